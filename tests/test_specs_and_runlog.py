"""Spec table handling, the run log and suites of checks over small catalogs built here."""

from datetime import datetime
from pathlib import Path

import pytest
from concord.session import checkpoint_base, materialize, temporary_stages

SPEC_ROWS = [
    (1, "wh", "dbo", "t_ok", "src", "dbo", "s_ok", "id", None, "TRUE"),
    (2, "wh", "dbo", "t_bad", "src", "dbo", "s_ok", "id", None, "true"),
    # The literal keeps its semicolon, so row 3 is missing from the source and fails.
    (3, "wh", "dbo", "t_ok", "src", "dbo", " SELECT id, v FROM s_ok WHERE v <> &quote&x;y&quote& ;", "ID", None, "TRUE "),
    (4, "wh", "dbo", "t_dup", "src", "dbo", "s_ok", "id", None, "TRUE"),
    (5, "wh", "dbo", "t_ok", "src", "dbo", "missing_table", "id", None, "TRUE"),
    (6, "wh", "dbo", "t_ok", "src", None, "s_ok", "id", None, "TRUE"),
    (7, "wh", "dbo", "t_ok", "src", "dbo", "s_ok", "nope", None, "TRUE"),
    (8, "wh", "dbo", "t_ok", "src", "dbo", "s_ok", "id", None, "FALSE"),
    (9, "wh", "dbo", "t_ok", "src", "dbo", "s_ok", "id, ,v", None, " TRUE"),
    (10, "wh", "dbo", "t_ok", "src", "dbo", "s_ok", "id", None, None),
]


EVENTS = [
    ("r1", 1, "t", 0, datetime(2024, 1, 1, 0, 0, 0), "RUNNING", None, None, None, None),
    ("r1", 1, "t", 1, datetime(2024, 1, 1, 0, 0, 5), "SUCCESS", "FAIL", 3, "m", "l"),
    ("r2", 2, "u", 0, datetime(2024, 1, 1, 0, 1, 0), "RUNNING", None, None, None, None),
    ("r3", 3, "v", 1, datetime(2024, 1, 1, 0, 2, 9), "FAILED", None, None, None, "l3"),
    ("r3", 3, "v", 0, datetime(2024, 1, 1, 0, 2, 0), "RUNNING", None, None, None, None),
]


def _staged(spark):
    return set(Path(checkpoint_base(spark).removeprefix("file:")).glob("failing-rows-*"))


def test_temporary_stages_delete_only_their_own_rows(spark):
    before = _staged(spark)
    kept = materialize(spark.range(3), "failing-rows")
    with pytest.raises(ValueError), temporary_stages(spark):
        assert materialize(spark.range(4), "failing-rows").count() == 4
        raise ValueError("the block fails")
    assert len(_staged(spark) - before) == 1 and kept.count() == 3
