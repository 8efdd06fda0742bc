"""Keep or reject texts by an ordered list of learnt rules.

Sequential covering: grow the conjunction of thresholds that best separates bad texts from good
ones, prune it on rows that it was not grown on, take out what it covers, and go on until no rule
is precise enough.  The list becomes one ``CASE WHEN`` expression that people can read and edit.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concord.llm.rules import Rule, as_column, cuts, holds, labelled_sample, simplified
from concord.llm.text_statistics import COUNTS, RATES, text_counts, with_rates
from concord.session import materialize


def _grow(values, bad, rows) -> Rule:
    """Add the condition with the highest information gain until only bad rows are left."""
    rule: Rule = ()
    while True:
        p, n = bad[rows].sum(), (~bad[rows]).sum()
        if n == 0 or p == 0:
            return rule
        before, best = np.log2(p / (p + n)), (1e-9, None)
        for c, column in values.items():
            own = column[rows]
            order = np.argsort(own, kind="stable")
            low_bad, ordered = np.concatenate([[0], np.cumsum(bad[rows][order])]), own[order]
            for t in cuts(own):
                k = int(np.searchsorted(ordered, t, "right"))
                for above, size, hit in ((False, k, low_bad[k]), (True, len(own) - k, p - low_bad[k])):
                    if hit:
                        gain = hit * (np.log2(hit / size) - before)
                        best = max(best, (gain, (c, above, float(t))), key=lambda x: x[0])
        if best[1] is None:
            return rule
        rule = (*rule, best[1])
        rows = rows[(values[best[1][0]][rows] > best[1][2]) == best[1][1]]


def _worth(rule: Rule, values, bad) -> float:
    """Precision on the given rows, with one more good row so that tiny rules count less."""
    found = holds(rule, values, len(bad))
    return (found & bad).sum() / (found.sum() + 1)


def _prune(rule: Rule, values, bad) -> Rule:
    """Drop conditions from the end while that does not lower the worth."""
    return max((rule[:k] for k in range(len(rule), 0, -1)), key=lambda r: _worth(r, values, bad))


def learn_decision_list(values: dict[str, np.ndarray], labels: np.ndarray, least_precision: float = 0.9,
                        most_rules: int = 16, seed: int = 7) -> list[Rule]:
    """Rules for bad texts (label 0), in the order in which they were learnt."""
    bad, rules = np.asarray(labels) == 0, []
    left, rng = np.arange(len(bad)), np.random.default_rng(seed)
    while bad[left].any() and len(rules) < most_rules:
        shuffled = rng.permutation(left)
        grown, kept_back = np.split(shuffled, [2 * len(shuffled) // 3])
        rule = _grow(values, bad, grown)
        if not rule:
            break
        part = {c: v[kept_back] for c, v in values.items()}
        rule = simplified(_prune(rule, part, bad[kept_back]))
        found = holds(rule, values, len(bad))[left]
        if (found & bad[left]).sum() < 3 or (found & bad[left]).sum() < least_precision * found.sum():
            break
        rules.append(rule)
        left = left[~found]
    return rules


def decision_column(rules: list[Rule]) -> Column:
    """Number of the first rule that holds, from 1; 0 where none does and the text is kept."""
    if not rules:
        return F.lit(0)
    decision = F.when(as_column(rules[0]), F.lit(1))
    for i, rule in enumerate(rules[1:], start=2):
        decision = decision.when(as_column(rule), F.lit(i))
    return decision.otherwise(F.lit(0))


def judge_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", max_labelled_rows: int = 10_000) -> DataFrame:
    """``id``, text statistics and ``rule``, the learnt rule that rejects the text (0: none).

    The list is learnt on the driver from at most ``max_labelled_rows`` labelled rows, picked by a
    hash of the id.  Every whole text is judged.  Null and empty texts have no words and are judged
    by the same rules.  Without labels no rule is learnt.  Repeated rows keep a row each.
    """
    rated = materialize(with_rates(text_counts(docs, id_col, text_col)), "statistics")
    known = (labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
             .filter(F.col("label").isNotNull()).groupBy("id").agg(F.max("label").alias("label")))
    values, marks = labelled_sample(rated.join(known, "id"), RATES, "label", max_labelled_rows)
    return rated.withColumn("rule", decision_column(learn_decision_list(values, marks)))


def rule_report(spark, data_dir: str) -> DataFrame:
    """Counts and verdict for every row of ``documents``.

    Texts under 50 words, or with over half of their words in repeated runs, fail outright.
    """
    judged = judge_quality(spark.read.parquet(f"{data_dir}/documents.parquet"),
                           spark.read.parquet(f"{data_dir}/labels.parquet"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(F.col("id").alias("doc_id"), *COUNTS[:5], failed.alias("base_failed"),
                         (~failed & (F.col("rule") == 0)).alias("kept"), "rule")
