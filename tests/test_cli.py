"""The command-line runner."""

import contextlib
import io

from waybill.__main__ import job_names, main


def test_lists_jobs():
    names = job_names()
    assert "order_lifecycle" in names and "nightly_refresh" in names
    assert not any(n.startswith("_") for n in names)


def test_runs_a_job(spark, sf001):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        main(["table_row_counts", sf001, "--rows", "10"])
    out = buf.getvalue()
    assert "stage_events" in out and "row_count" in out
