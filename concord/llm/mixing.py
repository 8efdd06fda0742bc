"""Mix sources to target weights along a curriculum.

Every source gets a share of the corpus by weight, at most a few passes over its own words.  Its
weight may change during training: the schedule is integrated into cumulative demand, and each
document copy is placed where that demand reaches the words before it.  Sorting by position gives
the training order.  All steps are DataFrame operations; the driver sees only totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from concord.operators.position import row_position
from concord.session import materialize

WORD = "[^\\x20\\x09-\\x0D]+"

# (weight, relative rate at equally spaced points of training), dealt to the sources in turn:
# heavy sources lead early, light ones are kept for the end.
CURRICULUM = [(5.0, [1.25, 1.0, 0.75]), (2.0, [1.0, 1.0, 1.0]), (1.0, [0.5, 1.0, 1.5])]


def source_targets(sizes: DataFrame, classes: list[tuple[float, list[float]]],
                   max_passes: int) -> DataFrame:
    """One row per source: ``source``, ``source_size``, ``target`` words and schedule ``rates``.

    The sources, in code point order with null last, take the classes in turn.  The targets sum up
    to the size of the corpus; a source stops at ``max_passes`` times its size, and the others share
    what it can't give, by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = row_position(totals, [], [F.col("source").asc_nulls_last()], "rank")
    turn = F.col("rank") % len(classes)
    weight, rates = F.lit(None).cast("double"), F.lit(None).cast("array<double>")
    for i, (w, shape) in enumerate(classes):
        weight = F.when(turn == i, F.lit(float(w))).otherwise(weight)
        rates = F.when(turn == i, F.array(*[F.lit(float(x)) for x in shape])).otherwise(rates)
    ranked = materialize(ranked.select("source", "source_size", weight.alias("weight"),
                                       rates.alias("rates")), "sources")

    # Raise the words per unit of weight until the sources that reach their limit no longer change.
    limit, level, full = F.col("source_size") * float(max_passes), 0.0, -1
    while True:
        at_limit = F.col("weight") * level >= limit
        now = ranked.agg(F.count_if(at_limit).alias("full"), F.sum("source_size").alias("size"),
                         F.sum(F.when(at_limit, limit)).alias("given"),
                         F.sum(F.when(~at_limit, F.col("weight"))).alias("weight")).first()
        if now.full == full or not now.weight:
            break
        full, level = now.full, ((now.size or 0) - (now.given or 0.0)) / now.weight
    return ranked.select("source", "source_size", "rates",
                         F.least(F.col("weight") * level, limit).alias("target"))


def position_of(share: Column, rates: Column) -> Column:
    """When, from 0 to 1, cumulative demand reaches ``share`` of the whole.

    ``rates`` are the demand at equally spaced times, joined by straight lines; the demand up to a
    time is the area below them.  The inverse is exact: a line's area is quadratic in time.
    """
    steps = F.size(rates) - 1
    part = lambda i: (F.element_at(rates, i) + F.element_at(rates, i + 1)) / (2 * steps)
    whole = F.aggregate(F.sequence(F.lit(1), steps), F.lit(0.0), lambda s, i: s + part(i))
    start = F.struct((share * whole).alias("left"), F.lit(0.0).alias("time"))

    def step(state, i):
        a, b, left = F.element_at(rates, i), F.element_at(rates, i + 1), state["left"]
        root = F.sqrt(F.greatest(a * a + 2 * (b - a) * steps * left, F.lit(0.0)))
        inside = F.when(left <= 0, F.lit(0.0)).otherwise(2 * left / (a + root))
        return F.struct(
            F.greatest(left - part(i), F.lit(0.0)).alias("left"),
            (state["time"] + F.when(left >= part(i), 1.0 / steps).otherwise(inside)).alias("time"))

    return F.least(F.aggregate(F.sequence(F.lit(1), steps), start, step, lambda s: s["time"]), F.lit(1.0))


def plan_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             source_col: str = "source", classes: list[tuple[float, list[float]]] = CURRICULUM,
             max_passes: int = 3, keep: list[str] | None = None,
             rows_per_slice: int = 5000) -> DataFrame:
    """How many words of each document the mix takes, and where in training it comes first.

    Returns ``id``, ``source``, ``size`` (words), ``source_size``, ``target`` (words the mix wants
    from the source), ``taken`` (words it takes from the document, repeats counted), ``position``
    (0 to 1; null if nothing is taken), and the columns named in ``keep`` in a struct ``kept``.
    Each source is passed over whole as often as its target allows; one more pass, in an order
    fixed by hashes of the ids, stops at the word that meets the target.

    Null texts have no words and nothing is taken from them.  A null source is a source of its own.
    Repeated rows count each.  An empty table gives an empty result.
    """
    kept = F.struct(*[F.col(f"`{c}`") for c in keep]) if keep else F.lit(True)
    sizes = materialize(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), kept.alias("kept"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.col(id_col)).alias("order")), "sizes")
    targets = source_targets(sizes, classes, max_passes)

    # Words before a document within its source: slices of the hash order are summed first, so a
    # source that holds a third of all rows is spread over many tasks.
    slices = max(1, sizes.count() // rows_per_slice)
    sliced = sizes.withColumn("slice", F.floor((F.col("order") / F.lit(2.0 ** 64) + 0.5) * slices))
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sliced.groupBy("source", "slice").agg(F.sum("size").alias("n"))
              .select(F.col("source").alias("s"), F.col("slice").alias("sl"),
                      F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    within = (Window.partitionBy("source", "slice").orderBy("order", "id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (sliced.withColumn("offset", F.coalesce(F.sum("size").over(within), F.lit(0)))
              .join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("sl")))
              .withColumn("offset", F.col("offset") + F.col("start")).drop("s", "sl", "start"))

    goal = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(goal / F.col("source_size"))).otherwise(0)
    rest = goal - F.col("passes") * F.col("source_size")
    taken = (F.col("passes") * F.col("size")
             + F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("offset"))))
    return (placed.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
            .withColumn("passes", passes).withColumn("taken", taken.cast("long"))
            .withColumn("position", F.when(F.col("taken") > 0, position_of(
                F.col("offset") / goal, F.col("rates"))))
            .select("id", "source", "size", "source_size", "target", "taken", "position", "offset",
                    "rates", "kept"))


def training_order(plan: DataFrame) -> DataFrame:
    """One row per document copy that the mix takes, sorted by its ``position`` in training.

    A copy that the target cuts short is still given whole; ``copy`` counts from 0.
    """
    copies = F.ceil(F.col("taken") / F.col("size")).cast("int")
    each = plan.filter("taken > 0").withColumn("copy", F.explode(F.sequence(F.lit(0), copies - 1)))
    share = (F.col("offset") + F.col("copy") * F.col("source_size")) / F.round("target")
    return each.withColumn("position", position_of(share, F.col("rates"))).orderBy("position", "id", "copy")


def mix_report(spark, data_dir: str) -> DataFrame:
    """Words that the mix takes from each row of ``documents``, in order of first use."""
    plan = plan_mix(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return plan.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken",
                       "position").orderBy(F.col("position").asc_nulls_last(), "doc_id")
