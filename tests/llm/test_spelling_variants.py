"""Spelling variants equal a comparison of all pairs of words."""

import random

from concord.llm import spelling_variants as variants
from concord.llm.spelling_variants import document_words, near_pairs, spelling_variants


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def test_halves_find_every_near_pair_once():
    draw = random.Random(3)
    for letters in ("ab", "abcé"):
        words = list({"".join(draw.choices(letters, k=draw.randint(6, 10))) for _ in range(150)})
        turned = [w[::-1] for w in words]
        found = [*near_pairs(words, words, False, 57), *near_pairs(turned, turned, True, 31)]
        assert sorted(found) == [(x, y) for x, a in enumerate(words) for y, b in enumerate(words) if one_apart(a, b)]


def expected(counts: dict[str, int]) -> list[tuple]:
    rows, form = [], {}
    near = {a: [b for b in counts if one_apart(a, b)] for a in counts}
    for word, n in counts.items():
        best = min(near[word], key=lambda x: (-counts[x], x), default=None)
        if best and counts[best] >= 10 * n:
            form[word] = best
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        rows.append((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    return sorted(rows)


def test_forms_and_roots(spark, monkeypatch):
    # Words with one beginning fill many indexes; misspellings of misspellings lead on to the root.
    monkeypatch.setattr(variants, "BLOCK_WORDS", 20)
    draw = random.Random(5)
    counts = {"con" + "".join(draw.choices("abc", k=5)): draw.randint(2, 9) for _ in range(150)}
    counts |= {"receive": 5000, "recieve": 300, "receeve": 400, "receevee": 20, "receevees": 2, "straße" + "n": 4, "x" * 3000: 3}
    rows = [(w, 1, "extra") for w in counts] + [(w, n - 1, None) for w, n in counts.items()]
    rows += [("onlyonce", 1, ""), ("short", 90, ""), (None, 5, "")]
    words = spark.createDataFrame(rows, "word string, n int, form string")
    assert sorted(map(tuple, spelling_variants(words).collect())) == expected(counts)
    assert spelling_variants(words.limit(0)).count() == 0


def test_words_of_documents(spark):
    docs = spark.createDataFrame([(1, "Äpfel ÄPFEL don't a1b"), (1, "Ab ab"), (2, None), (3, ""), (None, "x×1")],
                                 "doc_id int, text string")
    found = document_words(docs).collect()
    assert {(r.id, r.word, r.n) for r in found} == {
        (1, "Äpfel", 1 + 1), (1, "don", 1), (1, "t", 1), (1, "a", 1), (1, "b", 1), (1, "ab", 2), (None, "x×", 1)}
