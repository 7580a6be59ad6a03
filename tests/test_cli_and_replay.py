"""The command line, and replaying a landing micro-batch after a crash."""

import csv
import io
import os

from trackside.__main__ import available_jobs, main
from trackside.sources.tables import read_stored


def test_cli_lists_and_runs_jobs(spark, data_dir, scratch, capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "peak_late_hour_per_day" in listed and "backfill_days" in listed
    assert set(listed) == set(available_jobs())
    out = f"{scratch}/peak"
    assert main(["peak_late_hour_per_day", os.path.join(data_dir, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
