"""Keyed and positional extract comparisons against brute-force computations."""

import random
import re
from collections import Counter
from itertools import zip_longest

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from concord.operators.position import row_position
from concord.plans import files
from concord.plans.files import ExtractPairs, exact_number, file_sets, two_files
from concord.sources.delimited import ParsedExtracts
from concord.sources.sinks import export_report, read_csv_export

NUM = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")

# Two extract pairs made up for the test.  Pair p: repeated keys on both sides, a null key on
# each side, a price written without its trailing zero, case and blank drift, empty cells.
SIDE_1 = ["Order ID|Region|Unit Price|Remarks",
          "1|North|10.50|a", "2|South|3|", "2|South|3|b", "3|East|7|c", "|West|1|d", "5|West|2|e",
          "6|North|4|"]
SIDE_2 = ["Remarks|Unit Price|Order ID|Region|Batch",
          "a|10.5|1|North|9", "|3|2|South|9", "b|3|2|SOUTH|9", "c|7|3| East|9", "d|1||West|9",
          "f|8|9|North|9", "|4|6|North|9"]
# Pair q: the Unit Price column holds text in one file, so it never equals the other file.
Q_1 = ["Order ID|Unit Price", "1|1.0", "2|x"]
Q_2 = ["Order ID|Unit Price", "2|x", "1|1"]


def lines_frame(spark, files):
    rows = []
    for name, lines in files.items():
        rows += [(name, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def typed_rows(lines):
    header = lines[0].split("|")
    rows = [[v if v != "" else None for v in line.split("|")] for line in lines[1:]]
    numeric = {c: all(r[i] is None or NUM.match(r[i]) for r in rows) for i, c in enumerate(header)}

    def val(c, v):
        if v is None:
            return None
        return ("n", float(v)) if numeric[c] else ("t", v)

    return [{c: val(c, r[i]) for i, c in enumerate(header)} for r in rows]


def brute_keyed(a_lines, b_lines, key, nulls_equal=False):
    a, b = typed_rows(a_lines), typed_rows(b_lines)
    common = sorted(set(a_lines[0].split("|")) & set(b_lines[0].split("|")))
    cols = [c for c in common if c != key]
    aligned = []
    for ra in a:
        partners = [rb for rb in b if ra[key] == rb[key]]
        aligned += [(ra, rb) for rb in partners] or [(ra, None)]
    for rb in b:
        if not any(ra[key] == rb[key] for ra in a):
            aligned.append((None, rb))
    failing, names = 0, set()
    for ra, rb in aligned:
        bad = [c for c in cols if ra is None or rb is None or not (
            (ra[c] is not None and ra[c] == rb[c]) or (nulls_equal and ra[c] is None and rb[c] is None))]
        failing += bool(bad)
        names.update(bad)
    return len(aligned), len(cols), failing, ", ".join(sorted(names))


@pytest.fixture
def pairs(spark):
    files = {"p_1.txt": SIDE_1, "p_2.txt": SIDE_2, "q_1.txt": Q_1, "q_2.txt": Q_2}
    return ExtractPairs(ParsedExtracts(lines_frame(spark, files)))


@pytest.mark.parametrize("nulls_equal", [False, True])
def test_keyed_summary_matches_brute_force(pairs, nulls_equal):
    got = {r["file_pair"]: tuple(r)[1:5] for r in pairs.keyed_summary("Order ID", nulls_equal).collect()}
    assert got["p"] == brute_keyed(SIDE_1, SIDE_2, "Order ID", nulls_equal)
    assert got["q"] == brute_keyed(Q_1, Q_2, "Order ID", nulls_equal)


def test_keyed_summary_is_symmetric(spark):
    swapped = {"p_1.txt": SIDE_2, "p_2.txt": SIDE_1}
    a = ExtractPairs(ParsedExtracts(lines_frame(spark, {"p_1.txt": SIDE_1, "p_2.txt": SIDE_2})))
    b = ExtractPairs(ParsedExtracts(lines_frame(spark, swapped)))
    assert a.keyed_summary().collect() == b.keyed_summary().collect()


def test_key_status_stops_on_null_or_repeat(pairs):
    status = {r["file_pair"]: r["execution_status"] for r in pairs.key_status().collect()}
    assert status == {"p": "STOPPED", "q": "SUCCESS"}


def test_sorted_comparison_counts_surplus_positions(spark):
    a = ["Country|Region|Order Date|V", "X|R|d1|1", "X|R|d2|2", "Y|R|d1|3"]
    b = ["Country|Region|Order Date|V", "Y|R|d1|3", "X|R|d1|1", "X|R|d2|2", "Z|R|d1|4"]
    pairs = ExtractPairs(ParsedExtracts(lines_frame(spark, {"s_1.txt": a, "s_2.txt": b})))
    r = pairs.sorted_summary().first()
    assert (r["compared_rows"], r["compared_columns"], r["mismatch_count"]) == (4, 4, 1)
    assert r["mismatched_columns"] == "Country, Order Date, Region, V"


def test_file_order_ties(spark):
    a = ["Country|Region|Order Date|V", "X|R|d|1", "X|R|d|2"]
    b = ["Country|Region|Order Date|V", "X|R|d|2", "X|R|d|1"]
    pairs = ExtractPairs(ParsedExtracts(lines_frame(spark, {"t_1.txt": a, "t_2.txt": b})))
    assert pairs.sorted_summary().first()["test_result"] == "PASS"
    r = pairs.sorted_summary(ties="file").first()
    assert (r["test_result"], r["mismatch_count"], r["mismatched_columns"]) == ("FAIL", 2, "V")


def test_positions_are_a_sorted_numbering(spark):
    a = ["Country|Region|Order Date|V"] + [f"C{i % 7}|R{i % 3}|d{i % 5}|{i}" for i in range(200)]
    pairs = ExtractPairs(ParsedExtracts(lines_frame(spark, {"u_1.txt": a, "u_2.txt": a[:1]})))
    rows = sorted(pairs.positions().filter("side = 1").select("position", "vals").collect())
    keys = [(r["vals"][0], r["vals"][2], r["vals"][1], float(r["vals"][3])) for r in rows]
    assert [r["position"] for r in rows] == list(range(200))
    assert keys == sorted(keys)


def test_a_file_without_its_partner_fails(spark):
    files = {"a_1.txt": Q_1, "b_2.txt": Q_2, "c_1.txt": Q_1[:1], "q_1.txt": Q_1, "q_2.txt": Q_1}
    lone = ExtractPairs(ParsedExtracts(lines_frame(spark, files)))
    want = [("a", 2, 2, "FAIL"), ("b", 2, 2, "FAIL"), ("c", 0, 0, "FAIL")]
    for summary in (lone.keyed_summary(), lone.sorted_summary()):
        found = [(r.file_pair, r.compared_rows, r.mismatch_count, r.test_result) for r in summary.orderBy("file_pair").collect()]
        assert found[:3] == want and found[3][0] == "q"
    places = [(r.file_name, r.position) for r in lone.positions().orderBy("file_name", "position").collect()]
    assert places == [(f, i) for f in ("a_1.txt", "b_2.txt", "q_1.txt", "q_2.txt") for i in (0, 1)]
    assert {r.file_pair for r in lone.common_columns().collect()} == {"q"}


def test_common_columns_in_code_point_order(pairs):
    got = [(r["file_pair"], r["ordinal"], r["column_name"]) for r in pairs.common_columns().collect()]
    assert [c for p, _, c in sorted(got) if p == "p"] == ["Order ID", "Region", "Remarks", "Unit Price"]


def test_combinations_are_never_materialised(pairs):
    plan = pairs.keyed_summary()._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_keyed_report_lists_the_rows_of_failing_keys_once(pairs):
    report = pairs.keyed_report("Order ID").filter("file_pair = 'p'").collect()
    assert len({(r["side"], r["line_no"]) for r in report}) == len(report)
    assert "1" not in {r["Order ID"] for r in report}
    assert {(r["rows_1"], r["rows_2"]) for r in report if r["Order ID"] == "5"} == {(1, 0)}
    assert sorted(r["Region"] for r in report if r["Order ID"] == "3") == [" East", "East"]


def test_a_failing_pair_never_has_an_empty_report(spark):
    lines = ["Order ID|V", "7|a", "7|b"]
    pairs = ExtractPairs(ParsedExtracts(lines_frame(spark, {"r_1.txt": lines, "r_2.txt": lines})))
    assert pairs.keyed_summary().first()["mismatch_count"] == 2
    assert pairs.keyed_report().count() == 4
    assert sorted((r["V_1"], r["V_2"]) for r in pairs.failing_alignments().collect()) == [("a", "b"), ("b", "a")]


def test_failing_alignments_number_the_mismatches(pairs):
    for nulls_equal in (False, True):
        counts = {r["file_pair"]: r["mismatch_count"] for r in pairs.keyed_summary("Order ID", nulls_equal).collect()}
        found = pairs.failing_alignments("Order ID", nulls_equal).groupBy("file_pair").count().collect()
        assert {r["file_pair"]: r["count"] for r in found} == {k: n for k, n in counts.items() if n}


def test_long_ids_one_apart_stay_apart(spark):
    one, two = ["Order ID|V", "9007199254740992|130.20"], ["Order ID|V", "9007199254740993|130.2"]
    pairs = ExtractPairs(ParsedExtracts(lines_frame(spark, {"n_1.txt": one, "n_2.txt": two, "m_1.txt": one,
                                                            "m_2.txt": ["Order ID|V", "9007199254740992.0|1302e-1"]})))
    got = {r["file_pair"]: (r["compared_rows"], r["test_result"]) for r in pairs.keyed_summary().collect()}
    assert got == {"n": (2, "FAIL"), "m": (1, "PASS")}


def test_a_rewritten_file_is_read_again(spark, tmp_path):
    def verdict():
        lines = spark.read.parquet(str(tmp_path / "lines"))
        return ExtractPairs(ParsedExtracts(lines)).keyed_summary().first()["test_result"]

    one = {"w_1.txt": ["Order ID|V", "1|a"], "w_2.txt": ["Order ID|V", "1|a"]}
    for value, want in (("a", "PASS"), ("b", "FAIL")):
        one["w_2.txt"][1] = f"1|{value}"
        frame = lines_frame(spark, one).toPandas()
        (tmp_path / "lines").mkdir(exist_ok=True)
        frame.to_parquet(tmp_path / "lines" / "part.parquet")
        assert verdict() == want


def test_sorted_report_columns(spark):
    a = ["Country|Region|Order Date|V", "X|R|d1|1", "X|R|d2|2"]
    b = ["Country|Region|Order Date|V", "X|R|d1|1", "X|R|d2|3"]
    pairs = ExtractPairs(ParsedExtracts(lines_frame(spark, {"s_1.txt": a, "s_2.txt": b})))
    rows = pairs.sorted_report().collect()
    assert [(r["position"], r["V_1"], r["V_2"]) for r in rows] == [(1, "2", "3")]
    assert rows[0].__fields__ == ["file_pair", "position", "Country_1", "Order Date_1", "Region_1", "V_1",
                                  "Country_2", "Order Date_2", "Region_2", "V_2"]


def test_any_two_files_and_the_export_of_their_report(spark, tmp_path):
    (tmp_path / "old").mkdir()
    (tmp_path / "old" / "stock.csv").write_text("id;shelf;n\n1;b;5\n2;a;7\n3;c;\n")
    (tmp_path / "stock.csv").write_text("n;id;note;shelf\n5.0;1;x;b\n8;2;y;a\n")
    both = two_files(spark, str(tmp_path / "old" / "stock.csv"), str(tmp_path / "stock.csv"), ";", ("shelf",))
    assert [tuple(r)[1:] for r in both.keyed_summary("id").collect()] == [(3, 2, 2, "n, shelf", "FAIL")]
    report = both.sorted_report()
    rows = sorted(tuple(r)[1:] for r in report.collect())
    assert rows == [(0, "2", "7", "a", "2", "8", "a"), (2, "3", None, "c", None, None, None)]
    path = export_report(report, str(tmp_path / "reports"))
    assert sorted(tuple(r)[1:] for r in read_csv_export(spark, path, report.schema).collect()) == rows


def test_previews_unshared_rows_and_key_candidates(spark):
    one = ["K|Country|V", "3|b|1.0", "1|a|2", "1|a|2.0", "|c|4"]
    two = ["K|Country|V", "1|a|2", "3|b|1", "5|c|4", "|c|4"]
    pairs = ExtractPairs(ParsedExtracts(lines_frame(spark, {"s_1.txt": one, "s_2.txt": two})))
    shown = {(r["file_name"], r["view"], r["row_number"]): (r["K"], r["V"]) for r in pairs.previews(3).collect()}
    assert len(shown) == 12
    assert [shown["s_1.txt", "file", k] for k in range(3)] == [("3", "1.0"), ("1", "2"), ("1", "2.0")]
    assert [shown["s_1.txt", "sorted", k] for k in range(3)] == [("1", "2"), ("1", "2.0"), ("3", "1.0")]
    assert [shown["s_2.txt", "sorted", k] for k in range(3)] == [("1", "2"), ("3", "1"), ("5", "4")]
    assert sorted(tuple(r) for r in pairs.unshared_rows().collect()) == [
        ("s", "a", "1", "2", 2, 1), ("s", "c", "5", "4", 0, 1)]
    found = {r["key_columns"]: tuple(r)[2:] for r in pairs.key_candidates().collect()}
    assert found == {"Country": (2, 2, False), "K": (3, 1, False), "V": (2, 2, False), "Country,K": (3, 1, False),
                     "Country,V": (2, 2, False), "K,V": (3, 1, False)}


def test_keys_by_ordinal_and_composite(pairs, spark):
    by_name = {r["file_pair"]: tuple(r) for r in pairs.keyed_summary("Order ID").collect()}
    # "Order ID" is the first common column of pair p in code-point order.
    by_ordinal = {r["file_pair"]: tuple(r) for r in pairs.keyed_summary(1).collect()}
    assert by_ordinal["p"] == by_name["p"]
    a = ["K1|K2|V", "1|a|x", "1|b|y", "2|a|z"]
    b = ["K1|K2|V", "1|b|y", "1|a|x", "2|a|w"]
    two = ExtractPairs(ParsedExtracts(lines_frame(spark, {"c_1.txt": a, "c_2.txt": b})))
    r = two.keyed_summary(["K1", "K2"]).first()
    assert (r["compared_rows"], r["compared_columns"], r["mismatch_count"], r["mismatched_columns"]) == (3, 1, 1, "V")
    assert two.key_status(["K1", "K2"]).first()["execution_status"] == "SUCCESS"
    assert two.key_status("K1").first()["execution_status"] == "STOPPED"
    report = two.keyed_report(["K1", "K2"]).collect()
    assert sorted((x["side"], x["K1"], x["K2"], x["V"]) for x in report) == [(1, "2", "a", "z"), (2, "2", "a", "w")]
    with pytest.raises(ValueError):
        two.keyed_summary(0)
    with pytest.raises(ValueError):
        two.keyed_summary(4)


# Generated file contents: keys from a small domain (repeats and empty keys likely), values that
# mix numbers written differently, text with blanks and case changes, and empty cells.
KEYS = st.sampled_from(["1", "2", "3", ""])
VALUES = st.sampled_from(["", "1", "1.0", "2", "a", " a", "A"])
FILE = st.lists(st.tuples(KEYS, VALUES, VALUES), min_size=0, max_size=6)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(one=FILE, two=FILE, nulls_equal=st.booleans())
def test_keyed_summary_property(spark, one, two, nulls_equal):
    a = ["K|X|Y"] + ["|".join(r) for r in one]
    b = ["Y|K|X"] + ["|".join((r[2], r[0], r[1])) for r in two]
    pairs = ExtractPairs(ParsedExtracts(lines_frame(spark, {"h_1.txt": a, "h_2.txt": b})))
    got = [tuple(r)[1:5] for r in pairs.keyed_summary("K", nulls_equal).collect()]
    assert got == [brute_keyed(a, b, "K", nulls_equal)]


def brute_sorted(a_lines, b_lines):
    a, b = typed_rows(a_lines), typed_rows(b_lines)
    common = sorted(set(a_lines[0].split("|")) & set(b_lines[0].split("|")))
    order = [c for c in ("Country", "Region", "Order Date") if c in common]
    order += [c for c in common if c not in order]

    def key(row):
        return [(row[c] is None, row[c][1] if row[c] is not None else 0) for c in order]

    a, b = sorted(a, key=key), sorted(b, key=key)
    failing, names = 0, set()
    for i in range(max(len(a), len(b))):
        ra = a[i] if i < len(a) else None
        rb = b[i] if i < len(b) else None
        bad = [c for c in common if ra is None or rb is None or ra[c] is None or ra[c] != rb[c]]
        failing += bool(bad)
        names.update(bad)
    return max(len(a), len(b)), len(common), failing, ", ".join(sorted(names))


# Generated rows for the positional comparison: few distinct sort values so that ties occur.
SORT_ROW = st.tuples(st.sampled_from(["X", "Y", ""]), st.sampled_from(["r", "R"]),
                     st.sampled_from(["d1", "d2"]), st.sampled_from(["", "1", "2.5", "10"]))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(one=st.lists(SORT_ROW, max_size=6), two=st.lists(SORT_ROW, max_size=6))
def test_sorted_summary_property(spark, one, two):
    a = ["Country|Region|Order Date|V"] + ["|".join(r) for r in one]
    b = ["V|Order Date|Region|Country"] + ["|".join(reversed(r)) for r in two]
    pairs = ExtractPairs(ParsedExtracts(lines_frame(spark, {"g_1.txt": a, "g_2.txt": b})))
    got = [tuple(r)[1:5] for r in pairs.sorted_summary().collect()]
    assert got == [brute_sorted(a, b)]


def test_numbers_are_equal_by_exact_value(spark):
    equal = [["1e25", "1" + "0" * 25, "+10.00E24"], ["7.5", " 007.50\t", "75e-1", ".75E+1"], ["0", "-0.0", "0e99", ".0", "000"],
             ["-1e-19", "-.0000000000000000001"], ["1234567890123456789012e0", "1234567890123456789012"],
             ["1234567890123456789013e0"], ["1e-19"], ["10"], ["1"], ["1e99999999999999999999", "10e99999999999999999998"]]
    rows = [(k, v) for k, own in enumerate(equal) for v in own]
    found = spark.createDataFrame(rows, "k int, v string").select("k", exact_number(F.col("v")).alias("n")).distinct().collect()
    assert len(found) == len(equal) == len({r.n for r in found})


def test_summaries_see_tiny_and_huge_numbers(spark):
    a = ["Order ID|Country|Price", "1|X|0", "2|X|1e25", "3|X|5"]
    b = ["Order ID|Country|Price", "1|X|1e-19", "2|X|10000000000000000000000000", "3|X|5.0"]
    pairs = ExtractPairs(ParsedExtracts(lines_frame(spark, {"n_1.txt": a, "n_2.txt": b})))
    assert pairs.keyed_summary().first()["mismatch_count"] == 1 and pairs.sorted_summary().first()["mismatch_count"] == 1


def test_file_sets_do_not_depend_on_their_files(spark):
    # The lines of both sides, cut into files with other names, headers and column orders.
    files = {"new.csv": ["Order ID|Region|Unit Price|Remarks", *SIDE_1[1:4]], "a.txt": SIDE_1[:1] + SIDE_1[4:],
             "b_1.txt": SIDE_2[:5], "b_2.txt": ["Batch|Region|Remarks|Unit Price|Order ID"] + [
                 "|".join([f[4], f[3], f[0], f[1], f[2]]) for f in (line.split("|") for line in SIDE_2[5:])]}
    sets = ExtractPairs(file_sets(ParsedExtracts(lines_frame(spark, files)), F.array_contains("header", "Batch")), ("Region",))
    whole = ExtractPairs(ParsedExtracts(lines_frame(spark, {"sets_1.txt": SIDE_1, "sets_2.txt": SIDE_2})), ("Region",))
    assert sets.keyed_summary().collect() == whole.keyed_summary().collect()
    assert sets.sorted_summary().collect() == whole.sorted_summary().collect()
    both = ["Region", "Order ID"]
    assert sets.failing_alignments(both).count() == sets.keyed_summary(both).first()["mismatch_count"] > 0


def test_realigned_files_equal_a_walk_through_both(spark):
    draw = random.Random(2)
    head = "Country|Region|V"
    rows = [f"{draw.choice('XYZ')}|{draw.choice('RS')}|{draw.randint(1, 6)}" for _ in range(60)]
    other = [r for k, r in enumerate(rows) if k % 9] + ["W|R|1", "Z|T|9", "Z|T|9", "Y||2"]
    lone = rows[:30] + rows[31:]
    files = {"a_1.txt": [head, *rows], "a_2.txt": [head, *other], "b_1.txt": [head, *rows], "b_2.txt": [head, *lone],
             "c_1.txt": [head, *rows], "c_2.txt": [head, *rows[::-1]]}
    found = ExtractPairs(ParsedExtracts(lines_frame(spark, files))).realigned_report().collect()

    def walk(one, two):
        """Match copies, then pair what lies between matched rows."""
        cells = lambda r: tuple(v or None for v in r.split("|"))
        one, two = (sorted(map(cells, x), key=lambda r: [(v is None, v or "") for v in r]) for x in (one, two))
        shared, rest = Counter(one) & Counter(two), []
        for own in (one, two):
            gap, gaps, used = 0, {}, Counter()
            for place, row in enumerate(own):
                used[row] += 1
                if used[row] <= shared[row]:
                    gap += 1
                else:
                    gaps.setdefault(gap, []).append((place, row))
            rest.append(gaps)
        none = (None, (None,) * 3)
        return [(a[0], b[0], *a[1], *b[1]) for g in {*rest[0], *rest[1]} for a, b in zip_longest(*(r.get(g, []) for r in rest), fillvalue=none)]

    got = {p: sorted((tuple(r)[1:] for r in found if r.file_pair == p), key=repr) for p in "abc"}
    assert got["a"] == sorted(walk(rows, other), key=repr) and len(got["b"]) == 1 and not got["c"]


def test_sorted_summary_and_report_place_the_rows_once(spark, monkeypatch):
    placed = []
    monkeypatch.setattr(files, "row_position", lambda *args, **named: placed.append(args) or row_position(*args, **named))
    pairs = ExtractPairs(ParsedExtracts(lines_frame(spark, {"p_1.txt": SIDE_1, "p_2.txt": SIDE_2})))
    assert pairs.sorted_summary().first()["mismatch_count"] == pairs.sorted_report().count()
    assert len(placed) == 1


def test_key_candidates_move_digests_instead_of_texts(pairs):
    plan = pairs.key_candidates()._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(file_pair#\d+, side#\d+, i#\d+, j#\d+, d1#\d+L, d2#\d+L", plan)


def test_previews_sort_a_bounded_number_of_rows_per_task(spark, monkeypatch):
    monkeypatch.setattr(files, "ROWS_SORTED", 10)
    pairs = ExtractPairs(ParsedExtracts(lines_frame(spark, {
        f"p_{k}.txt": ["K|V"] + [f"{n * 7 % 31}|{n}" for n in range(31)] for k in (1, 2)})))
    shown = pairs.previews(3)
    assert re.search(r"hashpartitioning\(file_name.*, 7\), REPARTITION_BY_NUM", shown._jdf.queryExecution().executedPlan().toString())
    assert sorted((r["view"], r["row_number"], r["K"]) for r in shown.filter("file_name = 'p_1.txt'").collect()) == [
        ("file", 0, "0"), ("file", 1, "7"), ("file", 2, "14"), ("sorted", 0, "0"), ("sorted", 1, "1"), ("sorted", 2, "2")]
