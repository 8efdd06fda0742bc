import re

from odd_rows import documents, empty, prose

from concord.llm import near_duplicates as near_duplicates_module
from concord.llm import repeated_passages
from concord.llm.components import connected_components
from concord.llm.decontamination import find_passages
from concord.llm.near_duplicates import near_duplicates
from concord.llm.repeated_passages import remove_repeats


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a int, b int")).collect()}
    assert found == {**{i: 0 for i in range(1, 21)}, **{i: 100 for i in range(101, 130)}}


def grouped(rows, width):
    """Groups by comparing every pair of shingle sets."""
    sets = []
    for i, text in rows:
        words = (text or "").encode().lower().split()
        sets.append((i, {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()))
    group = {i: i for i, _ in sets}
    for _ in sets:
        for i, a in sets:
            for j, b in sets:
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    return group


def test_near_duplicates_equal_all_pairs(spark):
    rows = [(r.doc_id, r.text) for r in documents(spark).collect()]
    # Copies that drift step by step are one group although its ends differ.
    words = prose(4, 100).split()
    rows += [(100 + k, " ".join(["new%d" % i if i < 3 * k else w for i, w in enumerate(words)])) for k in range(12)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    for width in (2, 5):
        found = {r.id: r.component for r in near_duplicates(docs, width=width).collect()}
        assert found == grouped(rows, width)
    assert near_duplicates(empty(spark)).count() == 0


def test_texts_just_below_the_limit_are_told_apart_without_their_full_sets(spark, monkeypatch):
    confirmed, confirm = [], near_duplicates_module._confirmed

    def counted(pairs, *args):
        confirmed.append(pairs.count())
        return confirm(pairs, *args)

    monkeypatch.setattr(near_duplicates_module, "_confirmed", counted)
    # Any two of these made-up texts share about 70 % of their two-word shingles; the last two share more.
    text = lambda k: " ".join(f"new{k}x{i}" if i % 22 == k % 22 else f"word{i}" for i in range(200))
    rows = [(k, text(k)) for k in range(22)] + [(22, text(21) + " end")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id int, text string"), width=2).collect()
    assert {r.id: r.component for r in found} == grouped(rows, 2) == {**{k: k for k in range(22)}, 22: 21}
    assert sum(confirmed) <= len(rows)


def test_passages_equal_a_search_for_every_window(spark):
    docs, items = documents(spark), [(1, prose(1, 30)), (2, "ümlaut ß"), (3, ""), (None, None), (None, "same SAME")]
    found = find_passages(docs, spark.createDataFrame(items, "item_id int, text string"))
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item, text in items:
        words = word.findall((text or "").lower())
        for k in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[k:k + 10]), set()).add("null" if item is None else str(item))
    want = []
    for row in docs.collect():
        words, hit, own = word.findall((row.text or "").lower()), set(), set()
        for k in range(len(words)):
            for window, holders in windows.items():
                if tuple(words[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    own |= holders
        want.append((row.doc_id, len(words), len(hit), sorted(own)))
    got = [(r.id, r.n_words, sum(p.end - p.start for p in r.passages), r["items"]) for r in found.collect()]
    assert sorted(got) == sorted(want)
    assert find_passages(docs, spark.createDataFrame([], "item_id int, text string")).filter("size(items) > 0").count() == 0


def test_repeats_equal_a_search_for_every_string(spark, monkeypatch):
    length, texts = 40, {}
    docs = documents(spark)
    for r in docs.collect():
        texts.setdefault(r.doc_id, []).append((r.text or "").encode())
    count = {}
    for own in texts.values():
        for text in own:
            for k in range(len(text) - length + 1):
                count[text[k:k + length]] = count.get(text[k:k + length], 0) + 1
    want = []
    for i, own in texts.items():
        for text in own:
            gone = set()
            for k in range(len(text) - length + 1):
                if count[text[k:k + length]] > 1:
                    gone.update(range(k, k + length))
            want.append((i, bytes(b for k, b in enumerate(text) if k not in gone)))
    assert sorted((r.id, bytes(r.kept)) for r in remove_repeats(docs, length=length).collect()) == sorted(want)
    assert remove_repeats(empty(spark)).count() == 0
    # Anchors with more surroundings than one task may sort lose the same.
    monkeypatch.setattr(repeated_passages, "SORTED_KINDS", 1)
    assert sorted((r.id, bytes(r.kept)) for r in remove_repeats(docs, length=length).collect()) == sorted(want)
