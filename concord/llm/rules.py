"""Conjunctions of thresholds: how they are written down, tested with numpy and run by Spark."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A condition is (column, above, threshold): the value is over the threshold, or not over it.
Condition = tuple[str, bool, float]
Rule = tuple[Condition, ...]


def as_column(rule: Rule) -> Column:
    """The rule as a Spark condition; the empty rule holds for every row."""
    tests = [F.col(c) > F.lit(t) if above else F.col(c) <= F.lit(t) for c, above, t in rule]
    return reduce(lambda a, b: a & b, tests, F.lit(True))


def holds(rule: Rule, values: dict[str, np.ndarray], n: int) -> np.ndarray:
    """Which of ``n`` rows the rule holds for."""
    found = np.ones(n, bool)
    for c, above, t in rule:
        found &= (values[c] > t) == above
    return found


def cuts(values: np.ndarray, most: int = 32) -> np.ndarray:
    """Thresholds half-way between neighbouring quantiles of the values."""
    points = np.unique(np.quantile(values, np.linspace(0, 1, most + 1)))
    return (points[1:] + points[:-1]) / 2


def simplified(rule: Rule) -> Rule:
    """Only the tightest threshold for each column and direction, in a fixed order."""
    tight: dict[tuple[str, bool], float] = {}
    for c, above, t in rule:
        tight[c, above] = (max if above else min)(t, tight.get((c, above), t))
    return tuple((c, above, t) for (c, above), t in sorted(tight.items()))


def labelled_sample(rows: DataFrame, columns: list[str], label: str, most: int):
    """Up to ``most`` labelled rows, chosen by a hash of their ids, as numpy columns and labels."""
    known = (rows.filter(F.col(label).isNotNull()).select("id", *columns, label)
             .orderBy(F.xxhash64("id"), "id", *columns).limit(most).toPandas())
    return {c: known[c].to_numpy(float) for c in columns}, known[label].to_numpy(int)
