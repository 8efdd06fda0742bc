"""Score text quality with a sparse ensemble of readable rules.

Small boosted trees over text statistics are fitted to labels, and every path in them becomes a
rule.  A logistic regression with a lasso penalty keeps the few rules that matter and weighs them.
The result is a sum of weighted conditions, which Spark evaluates as an ordinary column.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concord.llm.rules import Rule, as_column, cuts, holds, labelled_sample, simplified
from concord.llm.text_statistics import RATES, text_counts, with_rates
from concord.session import materialize


def _grow(values, residual, rows, depth: int, least: int, path: Rule, found: dict[Rule, float]):
    """Split ``rows`` where the residual's variance falls most; record every path."""
    if path:
        found[path] = residual[rows].mean()
    if depth == 0 or len(rows) < 2 * least:
        return
    best, total = (1e-12, None), residual[rows].sum()
    for c, column in values.items():
        own = column[rows]
        order = np.argsort(own, kind="stable")
        sums, ordered = np.cumsum(residual[rows][order]), own[order]
        for t in cuts(own):
            n = int(np.searchsorted(ordered, t, "right"))
            if least <= n <= len(rows) - least:
                low = sums[n - 1]
                gain = low ** 2 / n + (total - low) ** 2 / (len(rows) - n) - total ** 2 / len(rows)
                best = max(best, (gain, (c, float(t))), key=lambda x: x[0])
    if best[1]:
        c, t = best[1]
        for above in (False, True):
            _grow(values, residual, rows[(values[c][rows] > t) == above], depth - 1, least,
                  (*path, (c, above, t)), found)


def tree_rules(values: dict[str, np.ndarray], labels: np.ndarray, trees: int = 24, depth: int = 3,
               rate: float = 0.3, seed: int = 7) -> list[Rule]:
    """The paths of boosted regression trees, each grown on half of the rows."""
    rng, n, rules = np.random.default_rng(seed), len(labels), {}
    score = np.zeros(n)
    for _ in range(trees):
        residual = labels - 1 / (1 + np.exp(-score))
        rows = rng.choice(n, max(1, n // 2), replace=False)
        paths: dict[Rule, float] = {}
        _grow(values, residual, rows, depth, max(5, n // 500), (), paths)
        for path, mean in paths.items():
            rules[simplified(path)] = None
            if not any(len(p) == len(path) + 1 and p[:-1] == path for p in paths):
                score += rate * 4 * mean * holds(path, values, n)
    return list(rules)


def lasso_logistic(x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 400):
    """Intercept and weights of a logistic regression with an L1 penalty on the weights."""
    n, k = x.shape
    w, v, b, c, t = np.zeros(k), np.zeros(k), 0.0, 0.0, 1.0
    step = 4 * n / (np.linalg.norm(x, 2) ** 2 + n) if k else 1.0
    for _ in range(steps):
        error = 1 / (1 + np.exp(-(x @ v + c))) - y
        moved = v - step * (x.T @ error) / n
        new, shift = np.sign(moved) * np.maximum(np.abs(moved) - step * penalty, 0), c - step * error.mean()
        following = (1 + np.sqrt(1 + 4 * t * t)) / 2
        v, c = new + (t - 1) / following * (new - w), shift + (t - 1) / following * (shift - b)
        w, b, t = new, shift, following
    return b, w


def fit_rule_ensemble(values: dict[str, np.ndarray], labels: np.ndarray,
                      penalty: float = 5e-4) -> tuple[float, list[tuple[float, Rule]]]:
    """Intercept and weighted rules; no rules if the labels do not differ."""
    if len(labels) == 0 or labels.min() == labels.max():
        return (0.0 if len(labels) == 0 else 4.0 * (2 * int(labels[0]) - 1)), []
    rules = tree_rules(values, labels)
    if not rules:
        return float(np.log(labels.mean() / (1 - labels.mean()))), []
    x = np.column_stack([holds(r, values, len(labels)) for r in rules]).astype(float)
    intercept, weights = lasso_logistic(x, labels, penalty)
    return float(intercept), [(float(w), r) for w, r in zip(weights, rules) if abs(w) > 1e-6]


def ensemble_column(intercept: float, weighted: list[tuple[float, Rule]]) -> Column:
    """The probability of label 1 as a Spark column."""
    total = F.lit(intercept)
    for weight, rule in weighted:
        total = total + F.when(as_column(rule), F.lit(weight)).otherwise(0.0)
    return 1 / (1 + F.exp(-total))


def score_quality(docs: DataFrame, labels: DataFrame, learn_from: Column, id_col: str = "doc_id",
                  text_col: str = "text", label_col: str = "quality",
                  max_labelled_rows: int = 10_000) -> DataFrame:
    """``id``, text statistics and ``score`` (0 to 1, higher for better texts) of every document.

    ``labels`` has ``id_col`` and ``label_col`` (1 good, 0 bad); rows where ``learn_from``, a
    condition on ``id``, does not hold are never learnt from.  The model is fitted on the driver to
    at most ``max_labelled_rows`` rows, picked by a hash of the id.  Every whole text is scored.

    Null and empty texts score like other texts without words.  Null labels are left out; with no
    labels every score is 0.5.  Repeated rows keep a row each.  Other columns are not read.
    """
    rated = materialize(with_rates(text_counts(docs, id_col, text_col)), "statistics")
    known = (labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
             .filter(F.col("label").isNotNull()).groupBy("id").agg(F.max("label").alias("label")))
    values, marks = labelled_sample(rated.filter(learn_from).join(known, "id"), RATES, "label",
                                    max_labelled_rows)
    return rated.withColumn("score", ensemble_column(*fit_rule_ensemble(values, marks)))


def quality_report(spark, data_dir: str) -> DataFrame:
    """Quality of ``documents``, learnt from two thirds of the ids in ``labels``."""
    held_out = lambda c: F.coalesce(F.crc32(F.col(c).cast("string").cast("binary")) % 3 == 1, F.lit(False))
    scored = score_quality(spark.read.parquet(f"{data_dir}/documents.parquet"),
                           spark.read.parquet(f"{data_dir}/labels.parquet"), ~held_out("id"))
    return scored.select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
