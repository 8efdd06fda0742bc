"""Parsing raw extract lines, checked against Python's csv reader on lines built here."""

import csv

from concord.functions.text import NULL_TOKENS
from concord.sources.delimited import ParsedExtracts

# Lines made up for the test: a header, quoting with an embedded separator and doubled quotes,
# carriage returns, a blank line, missing-value tokens, a short line and a line too long.
LINES = {
    "a_1.txt": [
        "Region|Country|Order ID|Remarks",
        'North|Ysmere|1|"said ""hi"" | left"\r',
        "South| Peloria |2|",
        "",
        "East|NA|3|n/a",
        "West|Orvania",
        "West|Orvania|5|x|extra",
        "Ünïcode|日本|6|  spaced  ",
        '"quoted"|"a|b"|7|"tail""',
    ],
    "b_1.txt": ["Order ID|Remarks", "1|ok"],
    "nohead_1.txt": [],
}


def frame(spark):
    rows = []
    for name, lines in LINES.items():
        rows += [(name, i + 1, line) for i, line in enumerate(lines)]
    rows.append(("nohead_1.txt", 2, "1|2"))
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def brute_force():
    cells, quarantine = set(), set()
    for name, lines in LINES.items():
        if not lines:
            continue
        header = next(csv.reader([lines[0]], delimiter="|", quotechar='"'))
        for no, line in enumerate(lines[1:], start=2):
            text = line[:-1] if line.endswith("\r") else line
            if not text.strip():
                continue
            fields = next(csv.reader([text], delimiter="|", quotechar='"'))
            if len(fields) > len(header):
                quarantine.add((name, no))
                continue
            for i, col in enumerate(header):
                v = fields[i] if i < len(fields) else None
                cells.add((name, no, col, None if v in NULL_TOKENS else v))
    return cells, quarantine


def test_cells_and_quarantine_match_a_csv_reader(spark):
    parsed = ParsedExtracts(frame(spark))
    want_cells, want_quarantine = brute_force()
    got = {tuple(r) for r in parsed.cells().collect()}
    # The csv reader keeps the unbalanced trailing quote of line 9 as text; so do we.
    assert got == want_cells
    assert {tuple(r) for r in parsed.quarantine.collect()} == want_quarantine


def test_shapes(spark):
    shapes = {r["file_name"]: tuple(r)[1:] for r in ParsedExtracts(frame(spark)).shapes().collect()}
    assert shapes["a_1.txt"] == (6, 4, 1)
    assert shapes["b_1.txt"] == (1, 2, 0)
    assert "nohead_1.txt" not in shapes


def test_extract_table_parses_every_line(spark, small_dir):
    from pyspark.sql import functions as F
    lines = spark.read.parquet(f"{small_dir}/flat_file_lines.parquet")
    parsed = ParsedExtracts(lines)
    shapes = parsed.shapes()
    data_lines = (lines.filter((F.col("line_no") > 1) & ~F.col("line").rlike(r"^\s*\r?\z"))
                  .join(parsed.headers.select("file_name"), "file_name").count())
    totals = shapes.agg(F.sum("data_rows"), F.sum("quarantined_lines")).first()
    assert totals[0] + totals[1] == data_lines
    per_file = parsed.cells().groupBy("file_name").agg(F.countDistinct("line_no").alias("n"))
    got = {r["file_name"]: r["n"] for r in per_file.collect()}
    assert got == {r["file_name"]: r["data_rows"] for r in shapes.collect() if r["data_rows"]}


def test_text_files_keep_line_numbers_across_splits(spark):
    import os
    import tempfile
    from concord.sources.delimited import lines_frame, read_delimited
    folder = tempfile.mkdtemp(prefix="lines-")
    # Files made up for the test, one of them long enough to be read in many splits.
    contents = {
        "big_1.txt": ["A|B"] + [f"{i}|{'x' * (i % 17)}" for i in range(3000)],
        "small_1.txt": ["A|B", "1|2", "", "3|4"],
    }
    for name, lines in contents.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = {(r["file_name"], r["line_no"]): r["line"] for r in lines_frame(spark, folder).collect()}
        parsed = read_delimited(spark, folder)
        shapes = {r["file_name"]: r["data_rows"] for r in parsed.shapes().collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = {(name, i + 1): line for name, lines in contents.items() for i, line in enumerate(lines)}
    assert got == want
    assert shapes == {"big_1.txt": 3000, "small_1.txt": 2}


def test_lines_stay_where_they_are_and_are_split_once(spark):
    rows = ParsedExtracts(frame(spark)).rows
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    physical = rows._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in physical and "hashpartitioning" not in physical
    assert plan.count("regexp_extract_all") == 1
