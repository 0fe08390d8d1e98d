"""The command-line runner finds every job and runs one end to end."""

import os

from tests.conftest import data_root
from tripflow.__main__ import available_jobs, main


def test_every_job_module_is_listed():
    jobs = available_jobs()
    assert "gold_reports.daily_summary" in jobs
    assert "medallion_jobs.medallion_end_to_end" in jobs
    assert jobs["quality_funnel"] is jobs["trip_checks.quality_funnel"]


def test_a_job_writes_its_result(spark, tmp_path):
    out = str(tmp_path / "hourly")
    assert main(["gold_reports.hourly_patterns", os.path.join(data_root(), "sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() == 24
