"""Typed reads, limits, latest runs and the empty-input guard."""

from __future__ import annotations

import pytest

from adpulse.schemas import TABLES
from adpulse.sources.tables import EmptyInputError, latest_runs, read_table, require_rows, scan_latest_run


def test_read_applies_the_declared_schema(spark, odd_root):
    for name, schema in TABLES.items():
        assert read_table(spark, odd_root, name).schema == schema


def test_limit_none_or_zero_reads_everything(spark, odd_root):
    whole = read_table(spark, odd_root, "campaigns").count()
    assert read_table(spark, odd_root, "campaigns", limit=None).count() == whole
    assert read_table(spark, odd_root, "campaigns", limit=0).count() == whole
    assert read_table(spark, odd_root, "campaigns", limit=5).count() == 5


def test_latest_runs_are_distinct_and_newest_first(spark):
    df = spark.createDataFrame([("2026-01-02",), ("2026-01-03",), ("2026-01-03",), (None,), ("2026-01-01",)],
                               "run_ts string")
    assert latest_runs(df, 2) == ["2026-01-03", "2026-01-02"]
    assert latest_runs(df.where("run_ts IS NULL"), 2) == []


def test_empty_inputs_stop_the_job(spark):
    empty = spark.createDataFrame([], "run_ts string, x long")
    with pytest.raises(EmptyInputError):
        require_rows(empty, "facts")
    with pytest.raises(EmptyInputError):
        scan_latest_run(empty)
