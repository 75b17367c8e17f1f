"""The command line lists jobs and writes a job's result."""

from __future__ import annotations

import tempfile

from eventlens.__main__ import main
from eventlens.plans import jobs


def test_list_names_jobs(capsys):
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "best_days" in names and "top_locations_report" in names


def test_job_writes_its_result(spark, sf0001):
    out = tempfile.mkdtemp(prefix="cli-", dir="/tmp") + "/best_days"
    assert main(["job", "best_days", sf0001, out]) == 0
    written = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert written == sorted(tuple(r) for r in jobs.best_days(spark, sf0001).collect())
