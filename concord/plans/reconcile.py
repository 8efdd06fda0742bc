"""Keyed column-level check of a target table against a source table.

Both sides are united and grouped by key, so each is scanned and shuffled once.  A group says how many
rows each side has under its key and holds the cells of one of them; a key that repeats many times is
one row per task before it moves.  The same pass evaluates every column pair, writes the failing rows to
the shared checkpoint folder, and takes all counts: a null or repeated key shows in them and makes the
result STOPPED.

Whatever is asked for afterwards (summary, per-column status, failing-row report, breakdowns) comes from
the written rows and these counts; only one row of counts reaches the driver.

Alignment ``how="left"`` (the default) checks target rows only: a source row the load
dropped is counted in ``source_only_rows`` but is not a mismatch.  ``how="full"`` makes it
one.  A row missing a side fails every pair, and always counts as a mismatch.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from concord.functions.equality import canonical_pair, cells_equal, family
from concord.operators.columns import ColumnPair, find_columns, pair_columns, pairs_frame
from concord.operators.keys import KeyProfile, key_profile
from concord.operators.sketches import row_hash
from concord.session import materialize

SUMMARY_SCHEMA = ("execution_status string, test_result string, compared_rows bigint, "
                  "compared_columns int, mismatch_count bigint, source_only_rows bigint, "
                  "target_only_rows bigint")
COLUMNS_SCHEMA = "column_name string, mismatch_count bigint, matches boolean"


@dataclass
class CheckResult:
    """Outcome of one keyed check."""

    execution_status: str
    test_result: str | None = None
    compared_rows: int | None = None
    compared_columns: int | None = None
    mismatch_count: int | None = None
    source_only_rows: int | None = None
    target_only_rows: int | None = None
    column_counts: list[tuple[str, int]] = field(default_factory=list)
    source_profile: KeyProfile | None = None
    target_profile: KeyProfile | None = None

    def summary_row(self) -> tuple:
        return (self.execution_status, self.test_result, self.compared_rows,
                self.compared_columns, self.mismatch_count, self.source_only_rows,
                self.target_only_rows)


def _any(conds):
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


class KeyedCheck:
    """Compare ``target`` with ``source`` row by row on ``keys``.

    ``mode`` is ``"text"`` (trimmed-text equality with numbers and times by value, null equal
    to null) or ``"value"`` (typed equality, a null equal to nothing unless ``nulls_equal``).
    ``carry`` names target columns kept on failing rows for breakdowns (by batch, by group).
    Key columns are found ignoring case and named in lower case in the report.
    ``expect_equal`` first compares the keys and a digest of each row, which moves far less data.  Cells are
    then compared only if a row fails, so it pays where the sides should agree, as after a load.
    """

    def __init__(self, source: DataFrame, target: DataFrame, keys: list[str],
                 how: str = "left", mode: str = "text", nulls_equal: bool | None = None,
                 carry: list[str] | None = None, suffixes: tuple[str, str] = ("_src", "_tgt"), expect_equal: bool = False):
        if how not in ("left", "full"):
            raise ValueError("how must be 'left' or 'full'")
        self.spark: SparkSession = target.sparkSession
        self.source, self.target = source, target
        self.key_names = [k.strip().lower() for k in keys]
        self.source_keys = find_columns(source, self.key_names)
        self.target_keys = find_columns(target, self.key_names)
        self.how, self.mode, self.nulls_equal = how, mode, nulls_equal
        for s, t in zip(self.source_keys, self.target_keys):
            kinds = [family(df.schema[k].dataType) for df, k in ((source, s), (target, t))]
            if kinds[0] != kinds[1] and not set(kinds) <= {"integral", "decimal"}:
                raise TypeError(f"key {t}: the source has {source.schema[s].dataType.simpleString()}, the target "
                                f"{target.schema[t].dataType.simpleString()}; cast one side before the check")
        self.carry = find_columns(target, carry or []) if carry else []
        self.suffixes, self.expect_equal = suffixes, expect_equal
        self.pairs: list[ColumnPair] = pair_columns(source, target, self.source_keys, self.target_keys)
        self._staged: DataFrame | None = None
        self._counts: dict[str, int] = {}
        self._profiles: tuple[KeyProfile, KeyProfile] | None = None
        self.result: CheckResult | None = None

    # -- plan ---------------------------------------------------------------------------

    def pairs_frame(self) -> DataFrame:
        return pairs_frame(self.spark, self.pairs)

    def _grouped(self) -> DataFrame:
        """One row per key: k0.. (key), the rows of each side (``in_source``, ``in_target``) and the cells of
        one of them (``s``, ``t``)."""
        names = [f"k{i}" for i in range(len(self.key_names))]
        cells = [{f"{side}{j}": (getattr(p, name), getattr(p, name + "_type")) for j, p in enumerate(self.pairs)}
                 for side, name in (("s", "source"), ("t", "target"))]
        cells[1] |= {f"c{i}": (c, self.target.schema[c].dataType) for i, c in enumerate(self.carry)}
        # The empty cell keeps a side's struct apart from a null when no column is compared.
        kinds = [T.StructType([T.StructField("any", T.BooleanType()), *(T.StructField(n, k) for n, (_, k) in own.items())])
                 for own in cells]
        filled = [F.struct(F.lit(True).alias("any"), *(F.col(f"`{c}`").alias(n) for n, (c, _) in own.items())) for own in cells]
        source, target = (df.select(*[F.col(f"`{k}`").alias(n) for k, n in zip(keys, names)], *[
            (filled[i] if i == side else F.lit(None)).cast(kinds[i]).alias("st"[i]) for i in (0, 1)])
            for side, (df, keys) in enumerate(((self.source, self.source_keys), (self.target, self.target_keys))))
        return source.unionByName(target).groupBy(*names).agg(
            F.count("s").alias("in_source"), F.count("t").alias("in_target"),
            F.first("s", ignorenulls=True).alias("s"), F.first("t", ignorenulls=True).alias("t"))

    def aligned(self) -> DataFrame:
        """Both sides side by side, with positional column names and one flag per pair.

        Columns: k0.. (key), t0../s0.. (pair values), c0.. (carried), _t/_s (how many rows of a side have
        the key), d0.. (pair differs), _fail (row fails), _scope (row counts under ``how``).
        """
        grouped, n = self._grouped(), len(self.pairs)
        has_t, has_s = F.col("in_target") > 0, F.col("in_source") > 0
        diffs = [~(has_t & has_s & cells_equal(F.col(f"s.s{j}"), p.source_type, F.col(f"t.t{j}"), p.target_type,
                                               self.mode, self.nulls_equal)) for j, p in enumerate(self.pairs)]
        # Keys of another numeric type were widened; those of target rows fit their own type.
        keys = [F.col(f"k{i}") if self.how == "full" else F.when(has_t, F.col(f"k{i}")).cast(self.target.schema[k].dataType).alias(f"k{i}")
                for i, k in enumerate(self.target_keys)]
        return grouped.select(
            *keys, *[F.col(f"t.t{j}") for j in range(n)], *[F.col(f"s.s{j}") for j in range(n)],
            *[F.col(f"t.c{i}") for i in range(len(self.carry))], F.col("in_target").alias("_t"), F.col("in_source").alias("_s"),
            *[d.alias(f"d{j}") for j, d in enumerate(diffs)],
            (has_t if self.how == "left" else F.lit(True)).alias("_scope"),
            reduce(lambda a, b: a | b, [F.col(f"k{i}").isNull() for i in range(len(self.key_names))]).alias("_null"),
        ).withColumn("_fail", (F.col("_t") == 0) | (F.col("_s") == 0) | _any([F.col(f"d{j}") for j in range(n)]))

    @staticmethod
    def _failing(aligned: DataFrame) -> DataFrame:
        return (aligned.filter(F.col("_scope") & F.col("_fail")).drop("_scope", "_fail", "_null")
                .withColumns({c: F.col(c) > 0 for c in ("_t", "_s")}))

    def failing_rows(self) -> DataFrame:
        """Aligned rows in scope that fail at least one pair (lazy)."""
        return self._failing(self.aligned())

    # -- execution ----------------------------------------------------------------------

    def profiles(self) -> tuple[KeyProfile, KeyProfile]:
        """Key profiles of (source, target); computed once, from the keys alone if nothing else was asked yet."""
        if self._profiles is None:
            # The two profiles are independent jobs; submit them together.
            with ThreadPoolExecutor(max_workers=2) as pool:
                src = pool.submit(key_profile, self.source, self.source_keys)
                tgt = pool.submit(key_profile, self.target, self.target_keys)
                self._profiles = (src.result(), tgt.result())
        return self._profiles

    @property
    def keys_unique(self) -> bool:
        sp, tp = self.profiles()
        return sp.is_unique and tp.is_unique

    @staticmethod
    def _key_counts() -> dict:
        """Counts over one row per key with its rows on each side (``_s``, ``_t``), ``_null``, ``_scope`` and ``_fail``."""
        counts = {}
        for side in ("_s", "_t"):
            rows = F.col(side)
            counts |= {f"rows{side}": F.sum(rows), f"null{side}": F.sum(F.when(F.col("_null"), rows)),
                       f"keys{side}": F.count_if(~F.col("_null") & (rows > 0)),
                       f"repeated{side}": F.count_if(~F.col("_null") & (rows > 1))}
        return counts | {"fail": F.count_if(F.col("_scope") & F.col("_fail")), "target_only": F.count_if(F.col("_s") == 0),
                         "source_only": F.count_if(F.col("_t") == 0)}

    def _take_counts(self, counts: dict) -> None:
        self._counts = c = {f"d{j}": 0 for j in range(len(self.pairs))} | {n: v or 0 for n, v in counts.items()}
        self._profiles = tuple(KeyProfile(c[f"rows{x}"], c[f"null{x}"], c[f"keys{x}"], c[f"repeated{x}"]) for x in ("_s", "_t"))

    def _digests(self) -> DataFrame:
        """One row per key for ``_key_counts``, from the keys and a 128-bit digest of the compared cells.

        The digests of a key are combined so that two equal ones cancel out.
        """
        names = [f"k{i}" for i in range(len(self.key_names))]
        cells = [canonical_pair(F.col(f"`{p.source}`"), p.source_type, F.col(f"`{p.target}`"), p.target_type) for p in self.pairs]
        source, target = (df.select(
            *[F.col(f"`{k}`").alias(n) for k, n in zip(keys, names)], F.lit(1 - side).alias("_s"), F.lit(side).alias("_t"),
            *[row_hash([pair[side] for pair in cells], salt).alias(salt) for salt in ("x", "y")])
            for side, (df, keys) in enumerate(((self.source, self.source_keys), (self.target, self.target_keys))))
        return source.unionByName(target).groupBy(*names).agg(
            F.sum("_s").alias("_s"), F.sum("_t").alias("_t"), F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y")).select(
            "_s", "_t", reduce(lambda a, b: a | b, [F.col(n).isNull() for n in names]).alias("_null"),
            ((F.col("_t") > 0) if self.how == "left" else F.lit(True)).alias("_scope"),
            ((F.col("_t") == 0) | (F.col("_s") == 0) | (F.col("x") != 0) | (F.col("y") != 0)).alias("_fail"))

    def staged(self) -> DataFrame:
        """Failing rows, written once to shared storage; every count is taken in the same pass."""
        # Digests stand for text equality of cells that have one type on both sides.
        alike = self.mode == "text" and self.nulls_equal is not False and all(p.source_type == p.target_type for p in self.pairs)
        if self._staged is None and self.expect_equal and alike:
            self._take_counts(self._digests().agg(*[c.alias(n) for n, c in self._key_counts().items()]).first().asDict())
            if self._counts["fail"] == 0 or not self.keys_unique:
                self._staged = self.failing_rows().limit(0)
        if self._staged is None:
            aligned, seen = self.aligned(), Observation()
            failing = F.col("_scope") & F.col("_fail")
            counts = self._key_counts() | {f"d{j}": F.count_if(failing & F.col(f"d{j}")) for j in range(len(self.pairs))}
            self._staged = materialize(self._failing(aligned.observe(seen, *[c.alias(n) for n, c in counts.items()])), "failing-rows")
            self._take_counts(seen.get)
        return self._staged

    def run(self) -> CheckResult:
        """Compare the two sides once, which gives the failing rows and every count."""
        if self.result is not None:
            return self.result
        self.staged()
        (sp, tp), c, n = self._profiles, self._counts, len(self.pairs)
        if not (sp.is_unique and tp.is_unique):
            self.result = CheckResult("STOPPED", source_profile=sp, target_profile=tp)
            return self.result
        compared = tp.rows if self.how == "left" else tp.rows + c["source_only"]
        self.result = CheckResult(
            "SUCCESS", "PASS" if c["fail"] == 0 else "FAIL", compared, n, c["fail"], c["source_only"],
            c["target_only"], [(p.target, c[f"d{j}"]) for j, p in enumerate(self.pairs)], sp, tp)
        return self.result

    # -- outputs --------------------------------------------------------------------------

    def summary(self) -> DataFrame:
        return self.spark.createDataFrame([self.run().summary_row()], SUMMARY_SCHEMA)

    def column_status(self) -> DataFrame:
        r = self.run()
        rows = [(name, cnt, cnt == 0) for name, cnt in r.column_counts]
        return self.spark.createDataFrame(rows, COLUMNS_SCHEMA)

    def report(self, sort: bool = True, carried: bool = False) -> DataFrame:
        """Failing rows: the keys (lower case), then for each pair failing somewhere the source
        value ``<Source>_src`` and target value ``<target>_tgt``, in target column order.

        With ``carried`` the carried target columns come first, as stored, to drill into one group."""
        r = self.run()
        lead = self.carry if carried else []
        if r.execution_status != "SUCCESS":
            return self._empty_report(lead)
        failing = {name for name, cnt in r.column_counts if cnt > 0}
        cols = [F.col(f"c{i}").alias(c) for i, c in enumerate(lead)]
        cols += [F.col(f"k{i}").alias(k) for i, k in enumerate(self.key_names)]
        for j, p in enumerate(self.pairs):
            if p.target in failing:
                cols += [F.col(f"s{j}").alias(p.source + self.suffixes[0]),
                         F.col(f"t{j}").alias(p.target + self.suffixes[1])]
        out = self.staged().select(*cols)
        return out.orderBy(*[F.col(f"`{k}`") for k in self.key_names]) if sort else out

    def _empty_report(self, lead: list[str]) -> DataFrame:
        cols = [F.col(f"`{c}`") for c in lead] + [F.col(f"`{k}`").alias(n) for k, n in zip(self.target_keys, self.key_names)]
        for p in self.pairs:
            cols += [F.lit(None).cast(p.source_type).alias(p.source + self.suffixes[0]),
                     F.col(f"`{p.target}`").alias(p.target + self.suffixes[1])]
        return self.target.select(*cols).limit(0)

    def breakdown(self, by: list[str]) -> DataFrame:
        """Per value of carried target columns ``by``: target rows, failing rows and
        target-only rows.  Target rows are counted from the target alone; failures come from
        the staged failing rows, so no second join of the two sides is needed."""
        r = self.run()
        if r.execution_status != "SUCCESS":
            return self.spark.createDataFrame([], ", ".join(
                [f"`{b}` string" for b in by] + ["compared_rows bigint", "mismatch_count bigint",
                                                  "target_only_rows bigint"]))
        idx = [self.carry.index(find_columns(self.target, [b])[0]) for b in by]
        names = [find_columns(self.target, [b])[0] for b in by]
        totals = self.target.groupBy(*[F.col(f"`{n}`") for n in names]).agg(
            F.count(F.lit(1)).alias("compared_rows"))
        fails = (self.staged().filter(F.col("_t"))
                 .groupBy(*[F.col(f"c{i}").alias(n) for i, n in zip(idx, names)])
                 .agg(F.count(F.lit(1)).alias("mismatch_count"),
                      F.count_if(~F.col("_s")).alias("target_only_rows")))
        cond = [totals[n].eqNullSafe(fails[n]) for n in names]
        return (totals.join(fails, cond, "left")
                .select(*[totals[n] for n in names], F.col("compared_rows").cast("long"),
                        F.coalesce(F.col("mismatch_count"), F.lit(0)).cast("long").alias("mismatch_count"),
                        F.coalesce(F.col("target_only_rows"), F.lit(0)).cast("long").alias("target_only_rows")))
