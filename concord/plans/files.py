"""Comparison of pairs of delimited extract files (``<pair>_1.txt`` against ``<pair>_2.txt``).

Columns are those named identically in both headers, in code-point order.  Each column is
typed per file the way a delimited reader infers it: numeric when every non-null value of that
column in that file reads as a number, else text.  Cells compare as typed values: numbers by
value (``130.20`` equals ``130.2``), text exactly, a number never equal to text; a null equals
nothing unless ``nulls_equal``.

* ``keyed_summary`` aligns the rows of a pair by a key column (full outer, a null key matching
  a null key).  A key repeated on both sides aligns every combination, as the semantics of a
  keyed join ask; the counts are computed by aggregation (rows grouped by key and by value
  tuple) without ever emitting those combinations, so a key held by a third of all rows costs
  no more than any other.
* ``sorted_summary`` aligns rows by their position after sorting each file, for files without
  a key; positions come from ``row_position`` (no single-partition window).

A file whose partner is missing is read by its own columns.  All its rows fail, and so does its pair
even if the file has no rows.

Small per-file and per-pair tables (headers, column types, failing key groups) are derived
from the data, so they are joined without a counting pass: adaptive execution broadcasts them
when their measured shuffle size is small.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from concord.operators.position import row_position
from concord.session import materialize
from concord.sources.delimited import ParsedExtracts, lines_frame

# A value that a delimited reader would take as a number (blanks around it allowed).
_BLANKS = " \t\n\x0b\f\r"
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"
SORT_FIRST = ("Country", "Region", "Order Date")
ROWS_SORTED = 50_000  # rows that a task of a preview sorts, about
SUMMARY_SCHEMA = ("file_pair string, compared_rows bigint, compared_columns int, "
                  "mismatch_count bigint, mismatched_columns string, test_result string")


def exact_number(text: Column) -> Column:
    """One spelling for every number by its exact value: ``+007.50`` and ``75e-1`` are ``75e-1``, ``1000`` is ``1e3``.

    That is the sign, the digits without outer zeros, and the power of ten of the last digit.  All of it is
    text, so neither long ids nor very large or small numbers lose anything.
    """
    spelled = F.upper(F.trim(text, F.lit(_BLANKS)))
    number, power = F.substring_index(spelled, "E", 1), F.substring(spelled, F.instr(spelled, "E") + 1, F.length(spelled))
    # A power of more digits than a number can count is kept as it is written.
    power = F.when(F.instr(spelled, "E") == 0, F.lit(0)).otherwise(power.try_cast("decimal(38,0)"))
    places = F.when(F.instr(number, ".") > 0, F.length(number) - F.instr(number, ".")).otherwise(F.lit(0))
    digits = F.ltrim(F.translate(number, "+-.", ""), F.lit("0"))
    core = F.rtrim(digits, F.lit("0"))
    sign = F.when(F.startswith(number, F.lit("-")), "-").otherwise("")
    return F.when(core == "", "0").otherwise(F.coalesce(
        F.concat(sign, core, F.lit("e"), (power - places + F.length(digits) - F.length(core)).cast("string")), spelled))


def file_pair(name: Column) -> Column:
    return F.regexp_replace(name, r"_[12]\.txt\z", "")


def file_side(name: Column) -> Column:
    return F.regexp_extract(name, r"_([12])\.txt\z", 1)


def two_files(spark: SparkSession, first: str, second: str, sep: str = "|",
              sort_first: tuple[str, ...] = SORT_FIRST) -> ExtractPairs:
    """Any two delimited files as one pair, whatever their names, folders and other columns are."""
    pair = " - ".join(path.rstrip("/").rsplit("/", 1)[-1] for path in (first, second))
    one, two = (lines_frame(spark, path).withColumn("file_name", F.lit(f"{pair}_{side}.txt"))
                for side, path in ((1, first), (2, second)))
    return ExtractPairs(ParsedExtracts(one.unionByName(two), sep), sort_first)


@dataclass
class FileSets:
    """Two sets of files, each as one file whose lines have the columns that all headers share."""

    headers: DataFrame
    rows: DataFrame


def file_sets(parsed: ParsedExtracts, in_second: Column, name: str = "sets") -> FileSets:
    """Put together the files of each side; ``in_second`` says of a file's ``file_name`` and ``header`` which.

    Columns are matched by name, wherever a file has them; how a side is split into files has no effect.
    """
    files = parsed.headers.select("file_name", "header", F.concat(
        F.lit(f"{name}_"), F.when(in_second, "2").otherwise("1"), F.lit(".txt")).alias("side_name"))
    held = files.select("file_name", F.explode(F.array_distinct("header")).alias("c")).groupBy("c").agg(F.count("*").alias("n"))
    total = files.count()
    common = F.array(*[F.lit(r.c) for r in held.filter(F.col("n") == total).orderBy("c").collect()]).cast("array<string>")
    rows = parsed.rows.join(files.select("file_name", "side_name"), "file_name").select("side_name", "line_no", F.transform(
        common, lambda c: F.try_element_at("fields", F.array_position("header", c).cast("int"))).alias("fields")).select(
        F.col("side_name").alias("file_name"), "line_no", common.alias("header"), "fields")
    return FileSets(files.select(F.col("side_name").alias("file_name"), common.alias("header")).distinct(), rows)


class ExtractPairs:
    """Typed, wide rows of both files of every extract pair.

    ``sort_first`` names the columns that lead the order of the positional comparison.
    """

    def __init__(self, parsed: ParsedExtracts | FileSets, sort_first: tuple[str, ...] = SORT_FIRST):
        self.sort_first = sort_first
        self.spark = parsed.headers.sparkSession
        heads = parsed.headers.select("file_name", "header", file_pair(F.col("file_name")).alias("file_pair"),
                                      file_side(F.col("file_name")).alias("side"))
        h1 = heads.filter(F.col("side") == "1").select("file_pair", F.col("header").alias("h1"))
        h2 = heads.filter(F.col("side") == "2").select("file_pair", F.col("header").alias("h2"))
        self.pairs = h1.join(h2, "file_pair", "full").select(
            "file_pair", F.array_sort(F.array_intersect(F.coalesce("h1", "h2"), F.coalesce("h2", "h1"))).alias("common"),
            (F.col("h1").isNotNull() & F.col("h2").isNotNull()).alias("complete"))
        rows = (parsed.rows.withColumn("file_pair", file_pair(F.col("file_name")))
                .withColumn("side", file_side(F.col("file_name")).cast("int"))
                .join(self.pairs, "file_pair"))
        vals = F.transform("common", lambda c: F.try_element_at(
            F.col("fields"), F.array_position(F.col("header"), c).cast("int")))
        # Parsed rows feed the typing pass and every comparison.  They are written once per object,
        # so that a later check reads the files as they are then.  Every number is spelled out here, once.
        wide = materialize(rows.select("file_pair", "side", "file_name", "line_no", "common", vals.alias("vals"))
                           .withColumn("numbers", F.transform("vals", lambda v: F.when(
                               v.rlike(NUMBER), F.concat(F.lit("n:"), exact_number(v))))), "extract-rows")
        # The rows of a file have text in few different sets of columns.
        numeric = (wide.select("file_name", F.zip_with("vals", "numbers", lambda v, n: v.isNull() | n.isNotNull()).alias("fits"))
                   .distinct().select("file_name", F.posexplode("fits").alias("i", "fits"))
                   .groupBy("file_name", "i").agg(F.bool_and("fits").alias("num"))
                   .groupBy("file_name")
                   .agg(F.array_sort(F.collect_list(F.struct("i", "num"))).alias("t"))
                   .select("file_name", F.transform("t", lambda x: x["num"]).alias("numeric")))
        self.rows = wide.join(numeric, "file_name")
        self._parsed, self._placed = wide, {}

    def common_columns(self) -> DataFrame:
        """(file_pair, ordinal, column_name) in code-point order, for pairs with both files."""
        return self.pairs.filter("complete").select("file_pair", F.posexplode("common").alias("pos", "column_name")).select(
            "file_pair", (F.col("pos") + 1).cast("int").alias("ordinal"), "column_name")

    @staticmethod
    def canonical() -> Column:
        """Typed value of each cell of a row as text: ``n:<number>`` or ``t:<text>``, null for null."""
        return F.transform("vals", lambda v, i: F.when(F.get("numeric", i), F.get("numbers", i))
                           .otherwise(F.concat(F.lit("t:"), v)))

    def _width(self) -> int:
        """The largest number of common columns of any pair."""
        return self.pairs.agg(F.max(F.size("common"))).first()[0] or 0

    # -- sorted positions -------------------------------------------------------------------

    def _in_order(self, ties: str) -> tuple[DataFrame, list[Column]]:
        """The rows, and the expressions that sort them within their file."""
        firsts = F.array(*[F.lit(c) for c in self.sort_first]).cast("array<string>")
        lead = F.filter(firsts, lambda c: F.array_contains(F.col("common"), c))
        width = self._width()
        if ties == "file":
            order_cols, width = lead, min(width, len(self.sort_first))
        else:
            order_cols = F.concat(lead, F.filter("common", lambda c: ~F.array_contains(firsts, c)))
        idx = F.transform(order_cols, lambda c: F.array_position(F.col("common"), c).cast("int"))
        order, spelled = [], []
        for k in range(width):
            pos = F.try_element_at(F.col("_idx"), F.lit(k + 1))
            v = F.try_element_at(F.col("vals"), pos)
            num = F.try_element_at(F.col("numeric"), pos)
            order.append(F.when(num, F.trim(v).try_cast("double")).asc_nulls_last())
            order.append(F.when(num, F.trim(v).try_cast("decimal(38,10)")).asc_nulls_last())
            order.append(F.when(~num, v).asc_nulls_last())
            spelled.append(v.asc_nulls_last())
        if ties != "file":
            order += spelled
        return self.rows.withColumn("_idx", idx), [*order, F.col("line_no").asc()]

    def positions(self, ties: str = "columns") -> DataFrame:
        """Rows with their 0-based position in sorted order within their file.

        The order is ``sort_first``, then (``ties="columns"``) the other common columns in name
        order, each ascending with nulls last, numbers by value and text by code point, and last
        the way numbers are written; ``ties="file"`` sorts by ``sort_first`` only and keeps file
        order among rows tied on them.
        """
        if ties not in self._placed:
            rows, order = self._in_order(ties)
            self._placed[ties] = row_position(rows, ["file_name"], order).drop("_idx")
        return self._placed[ties]

    def previews(self, n: int = 5) -> DataFrame:
        """The first ``n`` data rows of each file, as they stand (``view`` file) and as sorted.

        Each task sorts a bounded number of rows, however many there are, and keeps only its own first ``n``
        of a file before they are brought together.
        """
        rows, order = self._in_order("columns")
        tasks = self._parsed.count() // ROWS_SORTED + 1
        rows = rows.repartition(tasks, "file_name", F.floor(F.col("line_no") / (ROWS_SORTED // 10)))
        views = [rows.withColumn("row_number", F.row_number().over(Window.partitionBy("file_name").orderBy(*by)))
                 .filter(F.col("row_number") <= n).withColumn("view", F.lit(view))
                 for view, by in (("file", [F.col("line_no")]), ("sorted", order))]
        return views[0].unionByName(views[1]).select(
            "file_name", "view", (F.col("row_number") - 1).alias("row_number"),
            *_value_columns(self.column_names(), "", "vals"))

    # -- whole rows -------------------------------------------------------------------------

    def unshared_rows(self) -> DataFrame:
        """Distinct rows that the two files hold unequally often, with their number in each.

        Neither key nor position counts, so a missing row makes no other row fail.  Nulls are
        equal here; of several spellings of a number the first is shown.
        """
        names = self.column_names()
        values = [F.try_element_at("vals", F.array_position("common", F.lit(n)).cast("int")) for n in names]
        return (self.rows.withColumn("cv", self.canonical())
                .groupBy("file_pair", "cv")
                .agg(*[F.min(v).alias(n) for v, n in zip(values, names)],
                     F.count_if(F.col("side") == 1).alias("rows_1"), F.count_if(F.col("side") == 2).alias("rows_2"))
                .filter("rows_1 <> rows_2").drop("cv"))

    def key_candidates(self) -> DataFrame:
        """For every common column and every two of them, the rows of each file they don't tell apart.

        A row is unclear if it has a null there or shares the values with another row of its file.
        """
        # Candidates among the first k columns come first, so that k common columns have the first k * (k + 1) / 2.
        width = self._width()
        every = F.from_json(F.lit(json.dumps([[i, j] for j in range(width) for i in range(j + 1)])), "array<array<int>>")
        chosen = F.explode(F.slice(every, F.lit(1), (F.size("common") * (F.size("common") + 1) / 2).cast("int"))).alias("chosen")
        # Cells are told apart by digests of 128 bits: a row has many candidates, and long texts would move with each.
        digests = [F.transform("cv", lambda v: F.when(v.isNotNull(), F.xxhash64(F.lit(seed), v))).alias(f"d{seed}") for seed in (1, 2)]
        of = lambda cells: [F.get(cells, F.get("chosen", F.lit(k))) for k in (0, 1)]
        empty = of("d1")[0].isNull() | of("d1")[1].isNull()
        held = (self.rows.filter(F.size("common") > 0).withColumn("cv", self.canonical())
                .select("file_pair", "side", "common", *digests).select("file_pair", "side", "d1", "d2", chosen)
                .select("file_pair", "side", *[F.get("chosen", F.lit(k)).alias("ij"[k]) for k in (0, 1)],
                        *[F.when(~empty, F.xxhash64(*of(d))).alias(d) for d in ("d1", "d2")])
                .groupBy("file_pair", "side", "i", "j", "d1", "d2").agg(F.count("*").alias("n")))
        unclear = F.when((F.col("n") > 1) | F.col("d1").isNull(), F.col("n"))
        counts = held.groupBy("file_pair", "i", "j").agg(
            *[F.sum(F.when(F.col("side") == k, unclear)).alias(f"unclear_rows_{k}") for k in (1, 2)])
        found = lambda k: F.coalesce(f"unclear_rows_{k}", F.lit(0)).cast("long")
        return (self.pairs.filter(F.size("common") > 0).select("file_pair", "common", chosen)
                .select("file_pair", "common", "chosen", *[F.get("chosen", F.lit(k)).alias("ij"[k]) for k in (0, 1)])
                .join(counts, ["file_pair", "i", "j"], "left")
                .select("file_pair", F.array_join(F.transform(F.array_distinct("chosen"), lambda i: F.get("common", i)), ",")
                        .alias("key_columns"), found(1).alias("unclear_rows_1"), found(2).alias("unclear_rows_2"),
                        ((found(1) == 0) & (found(2) == 0)).alias("is_key")))

    def sorted_summary(self, ties: str = "columns", nulls_equal: bool = False) -> DataFrame:
        """Per pair: positions compared, columns, failing positions and failing column names."""
        pos = self.positions(ties).withColumn("cv", self.canonical())
        a = pos.filter(F.col("side") == 1).select("file_pair", "position", "common", F.col("cv").alias("cv1"))
        b = pos.filter(F.col("side") == 2).select("file_pair", "position", F.col("common").alias("common2"),
                                                  F.col("cv").alias("cv2"))
        aligned = a.join(b, ["file_pair", "position"], "full").withColumn(
            "common", F.coalesce("common", "common2"))
        both = F.col("cv1").isNotNull() & F.col("cv2").isNotNull()

        def same(x, y):
            eq = F.coalesce(x == y, F.lit(False))
            return (eq | (x.isNull() & y.isNull())) if nulls_equal else eq

        failing = F.filter("common", lambda c, i: ~(both & same(F.try_element_at("cv1", i + 1),
                                                                F.try_element_at("cv2", i + 1))))
        checked = aligned.select("file_pair", "common", failing.alias("failing"))
        return _summarise(checked, self.pairs, F.size("common"))

    # -- keyed ------------------------------------------------------------------------------

    def _key_positions(self, keys) -> Column:
        """1-based positions of the key columns in each pair's common columns.

        A key is a column name, or a 1-based ordinal into the common columns in code-point
        order; an ordinal outside the common columns of some pair is rejected.
        """
        keys = [keys] if isinstance(keys, (str, int)) else list(keys)
        ordinals = [k for k in keys if isinstance(k, int)]
        if ordinals:
            smallest = self.pairs.filter("complete").agg(F.min(F.size("common"))).first()[0] or 0
            bad = [k for k in ordinals if k < 1 or k > smallest]
            if bad:
                raise ValueError(f"key ordinals {bad} are outside the common columns (1..{smallest})")
        return F.array(*[F.lit(k) if isinstance(k, int)
                         else F.array_position(F.col("common"), F.lit(k)).cast("int") for k in keys])

    def _keyed_rows(self, keys) -> DataFrame:
        """Rows of pairs holding every key column, with the typed key tuple and the typed
        values of the other common columns (``cv``)."""
        kpos = self._key_positions(keys)
        n_keys = 1 if isinstance(keys, (str, int)) else len(keys)
        return (self.rows.withColumn("_kpos", kpos)
                .filter(F.forall("_kpos", lambda p: p > 0))
                .withColumn("cv", self.canonical())
                .withColumn("key", F.array(*[F.try_element_at("cv", F.get("_kpos", F.lit(k))) for k in range(n_keys)]))
                .withColumn("cv", F.filter("cv", lambda x, i: ~F.array_contains(F.col("_kpos"), i + 1)))
                .withColumn("names", F.filter("common", lambda c, i: ~F.array_contains(F.col("_kpos"), i + 1))))

    def _key_groups(self, keys, nulls_equal: bool) -> tuple[DataFrame, DataFrame]:
        """The keyed rows, and per key its rows on each side and its aligned and failing combinations."""
        rows = self._keyed_rows(keys).select("file_pair", "side", "line_no", "file_name", "key", "cv")
        g = ["file_pair", "key"]
        comparable = F.lit(True) if nulls_equal else ~F.exists("cv", lambda x: x.isNull())
        by_tuple = (rows.groupBy(*g, "cv")
                    .agg(F.count_if(F.col("side") == 1).alias("n1"), F.count_if(F.col("side") == 2).alias("n2"))
                    .withColumn("eq", F.when(comparable, F.col("n1") * F.col("n2")).otherwise(F.lit(0))))
        groups = by_tuple.groupBy(*g).agg(F.sum("n1").alias("n1"), F.sum("n2").alias("n2"), F.sum("eq").alias("eq"))
        aligned = F.when((F.col("n1") > 0) & (F.col("n2") > 0), F.col("n1") * F.col("n2")) \
            .otherwise(F.col("n1") + F.col("n2"))
        groups = groups.withColumn("aligned", aligned).withColumn("fail", F.col("aligned") - F.col("eq"))
        return rows, groups

    def keyed_summary(self, key="Order ID", nulls_equal: bool = False) -> DataFrame:
        """Per pair, rows aligned on ``key`` (full outer; repeated keys align every combination).

        ``key`` is a column name, a 1-based ordinal, or a list of them for a composite key.
        """
        rows, groups = self._key_groups(key, nulls_equal)
        counts = groups.groupBy("file_pair").agg(F.sum("aligned").cast("long").alias("compared_rows"),
                                                 F.sum("fail").cast("long").alias("mismatch_count"))
        # Columns failing somewhere: only groups holding a failing combination are examined.
        bad = groups.filter(F.col("fail") > 0).select(
            F.col("file_pair").alias("bad_pair"), F.col("key").alias("bad_key"),
            ((F.col("n1") == 0) | (F.col("n2") == 0)).alias("one_sided"))
        cells = (rows.join(bad, (F.col("file_pair") == F.col("bad_pair"))
                           & F.col("key").eqNullSafe(F.col("bad_key")))
                 .select("file_pair", "key", "one_sided", F.posexplode("cv").alias("i", "v")))
        stats = cells.groupBy("file_pair", "key", "i").agg(
            F.max("one_sided").alias("one_sided"), F.count_if(F.col("v").isNull()).alias("nulls"),
            F.count("v").alias("values"), F.min("v").alias("lo"), F.max("v").alias("hi"))
        if nulls_equal:
            col_fails = (F.col("one_sided") | ((F.col("nulls") > 0) & (F.col("values") > 0))
                         | (F.col("lo") != F.col("hi")))
        else:
            col_fails = F.col("one_sided") | (F.col("nulls") > 0) | (F.col("lo") != F.col("hi"))
        kpos = self._key_positions(key)
        names = self.pairs.select("file_pair", F.filter(
            "common", lambda c, i: ~F.array_contains(kpos, i + 1)).alias("names"))
        failing_cols = (stats.filter(col_fails).select("file_pair", "i").distinct()
                        .join(names, "file_pair")
                        .select("file_pair", F.element_at("names", F.col("i") + 1).alias("name"))
                        .groupBy("file_pair").agg(F.array_join(F.array_sort(F.collect_list("name")), ", ")
                                                  .alias("mismatched_columns")))
        n_keys = 1 if isinstance(key, (str, int)) else len(key)
        out = (self.pairs.filter(F.forall(kpos, lambda p: p > 0) | ~F.col("complete"))
               .join(counts, "file_pair", "left").join(failing_cols, "file_pair", "left"))
        return out.select(
            "file_pair", F.coalesce("compared_rows", F.lit(0)).cast("long").alias("compared_rows"),
            (F.size("common") - n_keys).cast("int").alias("compared_columns"),
            F.coalesce("mismatch_count", F.lit(0)).cast("long").alias("mismatch_count"),
            F.coalesce("mismatched_columns", F.lit("")).alias("mismatched_columns"),
            F.when(F.col("complete") & (F.coalesce("mismatch_count", F.lit(0)) == 0), "PASS").otherwise("FAIL").alias("test_result"))

    def column_names(self) -> list[str]:
        """Every column name common to some pair, in code-point order (schema-sized)."""
        names = {r["c"] for r in self.pairs.select(F.explode("common").alias("c")).distinct().collect()}
        return sorted(names, key=lambda n: [ord(ch) for ch in n])

    def keyed_report(self, key="Order ID", nulls_equal: bool = False) -> DataFrame:
        """Every row of every key that fails: file_pair, side, line_no, how many rows each side has
        under the key (``rows_1``, ``rows_2``), and the row's values as in the file.

        A row is listed once, however many rows of the other side it is compared with.
        """
        _, groups = self._key_groups(key, nulls_equal)
        bad = groups.filter("fail > 0").select("file_pair", "key", F.col("n1").alias("rows_1"), F.col("n2").alias("rows_2"))
        return (self._keyed_rows(key).join(bad, ["file_pair", "key"])
                .select("file_pair", "side", "line_no", "rows_1", "rows_2",
                        *_value_columns(self.column_names(), "", "vals")))

    def failing_alignments(self, key="Order ID", nulls_equal: bool = False) -> DataFrame:
        """Every failing aligned row: both line numbers, the key columns, and both sides' other values.

        Rows under a repeated key align in every combination, as in ``keyed_summary``; only keys that
        fail somewhere are joined.
        """
        _, groups = self._key_groups(key, nulls_equal)
        bad = groups.filter("fail > 0").select("file_pair", "key")
        rows = self._keyed_rows(key).join(bad, ["file_pair", "key"])
        side = lambda n: rows.filter(F.col("side") == n).select(
            "file_pair", "key", F.col("line_no").alias(f"line_no_{n}"), F.col("common").alias(f"common{n}"),
            F.col("vals").alias(f"v{n}"), F.col("cv").alias(f"c{n}"))
        aligned = side(1).join(side(2), ["file_pair", "key"], "full")
        unequal = F.exists(F.arrays_zip("c1", "c2"), lambda x: ~(
            x["c1"].eqNullSafe(x["c2"]) if nulls_equal else F.coalesce(x["c1"] == x["c2"], F.lit(False))))
        keys = [key] if isinstance(key, str) else list(key)
        names = [n for n in self.column_names() if n not in keys]
        of = lambda n, k: F.try_element_at(F.col(f"v{k}"), F.array_position(F.col(f"common{k}"), F.lit(n)).cast("int"))
        plain = lambda n: n.replace(" ", "_")
        return (aligned.filter(F.col("v1").isNull() | F.col("v2").isNull() | unequal)
                .select("file_pair", "line_no_1", "line_no_2",
                        *[F.when(F.col("v1").isNotNull(), of(k, 1)).otherwise(of(k, 2)).alias(plain(k)) for k in keys],
                        *[of(n, k).alias(f"{plain(n)}_{k}") for k in (1, 2) for n in names]))

    def sorted_report(self, ties: str = "columns", nulls_equal: bool = False) -> DataFrame:
        """Failing positions of the positional comparison: file_pair, position, the whole row of
        file 1 (``_1`` columns) and the whole row of file 2 (``_2`` columns)."""
        pos = self.positions(ties).withColumn("cv", self.canonical())
        a = pos.filter(F.col("side") == 1).select("file_pair", "position", "common",
                                                  F.col("vals").alias("v1"), F.col("cv").alias("c1"))
        b = pos.filter(F.col("side") == 2).select("file_pair", "position", F.col("common").alias("common2"),
                                                  F.col("vals").alias("v2"), F.col("cv").alias("c2"))
        aligned = a.join(b, ["file_pair", "position"], "full").withColumn(
            "common", F.coalesce("common", "common2"))
        both = F.col("c1").isNotNull() & F.col("c2").isNotNull()

        def same(x, y):
            eq = F.coalesce(x == y, F.lit(False))
            return (eq | (x.isNull() & y.isNull())) if nulls_equal else eq

        fails = F.size(F.filter("common", lambda c, i: ~(both & same(F.try_element_at("c1", i + 1),
                                                                       F.try_element_at("c2", i + 1))))) > 0
        names = self.column_names()
        return (aligned.filter(fails)
                .select("file_pair", "position", *_value_columns(names, "_1", "v1"),
                        *_value_columns(names, "_2", "v2")))

    def realigned_report(self) -> DataFrame:
        """Rows that differ when the sorted files are read side by side, finding the place again after each.

        Rows with equal values are matched first, copy by copy; both files hold them in one order.  What is
        left lies in gaps between them.  In a gap the rows of both files are paired in order, and the surplus
        of one file stays alone, so a missing row is one row here.  Columns: file_pair, position_1,
        position_2, and the values of both rows (``_1``, ``_2``).
        """
        placed = self.positions().withColumn("cv", self.canonical())
        of = lambda k, value: F.when(F.col("side") == k, value)
        # Copies of a row stand together, so its first position and their number tell which have a partner.
        held = placed.groupBy("file_pair", "cv").agg(*[
            f(of(k, F.col("position"))).alias(f"{n}_{k}") for k in (1, 2) for f, n in ((F.min, "first"), (F.count, "n"))])
        copy = F.col("position") - F.when(F.col("side") == 1, F.col("first_1")).otherwise(F.col("first_2"))
        left = placed.join(held, ["file_pair", "cv"]).filter(copy >= F.when(F.col("side") == 1, F.col("n_2")).otherwise(F.col("n_1")))
        left = left.select("file_pair", "file_name", "side", "position", "common", "vals")
        # A gap is known by the matched rows before it, which are as many in both files.
        left = row_position(left, ["file_name"], [F.col("position")], name="nth").withColumn("gap", F.col("position") - F.col("nth"))
        left = materialize(left, "unmatched-rows")
        starts = left.groupBy("file_name", "gap").agg(F.min("nth").alias("start"))
        left = left.join(starts, ["file_name", "gap"]).withColumn("place", F.col("nth") - F.col("start"))
        side = lambda k: left.filter(F.col("side") == k).select(
            "file_pair", "gap", "place", F.col("position").alias(f"position_{k}"), F.col("common").alias(f"common{k}"), F.col("vals").alias(f"v{k}"))
        names = self.column_names()
        return side(1).join(side(2), ["file_pair", "gap", "place"], "full").select(
            "file_pair", "position_1", "position_2",
            *[c for k in (1, 2) for c in _value_columns(names, f"_{k}", f"v{k}", f"common{k}")])

    def key_status(self, key="Order ID") -> DataFrame:
        """Per pair: SUCCESS when the key is non-null and unique within each file, else STOPPED."""
        keyed = self._keyed_rows(key).select("file_pair", "file_name", "key")
        per_key = keyed.groupBy("file_pair", "file_name", "key").agg(F.count(F.lit(1)).alias("n"))
        bad = per_key.groupBy("file_pair").agg(
            F.count_if(F.exists("key", lambda k: k.isNull()) | (F.col("n") > 1)).alias("bad"))
        kpos = self._key_positions(key)
        return (self.pairs.filter(F.forall(kpos, lambda p: p > 0)).join(bad, "file_pair", "left")
                .select("file_pair", F.when(F.coalesce("bad", F.lit(0)) > 0, "STOPPED")
                        .otherwise("SUCCESS").alias("execution_status")))


def _value_columns(names: list[str], suffix: str, values: str, common: str = "common") -> list[Column]:
    """One column per name: the raw value of that column in ``values`` (null if absent)."""
    return [F.try_element_at(F.col(values), F.array_position(F.col(common), F.lit(n)).cast("int"))
            .alias(f"{n}{suffix}") for n in names]


def _summarise(checked: DataFrame, pairs: DataFrame, n_columns: Column) -> DataFrame:
    """Per pair totals from aligned rows carrying the array of their failing column names."""
    # Rows fail in few different sets of columns; they are counted by set, and then each set by its columns.
    # The null name stands for all rows.
    failing = F.size("failing") > 0
    by_name = (checked.groupBy("file_pair", "failing").agg(F.count(F.lit(1)).alias("n"))
               .select("file_pair", "n", F.when(failing, F.col("n")).otherwise(0).alias("fail"),
                       F.explode(F.array_append("failing", F.lit(None).cast("string"))).alias("name"))
               .groupBy("file_pair", "name").agg(F.sum("n").alias("n"), F.sum("fail").alias("fail")))
    every = F.col("name").isNull()
    counts = by_name.groupBy("file_pair").agg(
        F.max(F.when(every, F.col("n"))).alias("compared_rows"), F.max(F.when(every, F.col("fail"))).alias("mismatch_count"),
        F.array_join(F.array_sort(F.collect_list("name")), ", ").alias("mismatched_columns"))
    out = pairs.join(counts, "file_pair", "left")
    return out.select(
        "file_pair", F.coalesce("compared_rows", F.lit(0)).cast("long").alias("compared_rows"),
        n_columns.cast("int").alias("compared_columns"),
        F.coalesce("mismatch_count", F.lit(0)).cast("long").alias("mismatch_count"),
        F.coalesce("mismatched_columns", F.lit("")).alias("mismatched_columns"),
        F.when(F.col("complete") & (F.coalesce("mismatch_count", F.lit(0)) == 0), "PASS").otherwise("FAIL").alias("test_result"))

