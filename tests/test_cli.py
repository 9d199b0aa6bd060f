"""The command-line entry: report discovery and a run that writes its result."""

from __future__ import annotations

from adpulse.__main__ import main


def test_list_prints_names(capsys):
    assert main(["list"]) == 0
    assert "latest_budget_plan" in capsys.readouterr().out


def test_run_writes_parquet(spark, small_root, tmp_path):
    out = str(tmp_path / "plan")
    assert main(["latest_budget_plan", "--root", small_root, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
