"""The command-line runner: job discovery and one run writing Parquet."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

import pyarrow.parquet as pq

from civicflow.__main__ import runnable_jobs
from civicflow.plans import core, dashboard, streams

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_jobs_are_found_by_name():
    jobs = runnable_jobs()
    assert jobs["build_mart"] is core.build_mart
    assert jobs["slowest_types"] is dashboard.slowest_types
    assert jobs["stream_daily_borough_counts"] is streams.stream_daily_borough_counts
    # Jobs that need more than a data folder (a database URL) are not offered.
    assert "export_mart_to_database" not in jobs


def test_run_writes_the_result_as_parquet(tiny_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "daily_trend")
    done = subprocess.run([sys.executable, "-m", "civicflow", "daily_trend", "--data-dir", tiny_dir,
                           "--output", out, "--master", "local[2]"],
                          cwd=ROOT, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    table = pq.read_table(out)
    assert table.schema.names == ["complaint_date", "total"]
    assert table.num_rows > 0


def test_daily_runs_share_a_warehouse(tiny_dir):
    warehouse = os.path.join(tempfile.mkdtemp(prefix="cli-"), "warehouse")
    for _ in range(2):
        done = subprocess.run([sys.executable, "-m", "civicflow", "daily_batch_run", "--data-dir", tiny_dir,
                               "--warehouse", warehouse, "--master", "local[2]"],
                              cwd=ROOT, capture_output=True, text=True, timeout=900)
        assert done.returncode == 0, done.stderr[-2000:]
    log = pq.read_table(os.path.join(warehouse, "run_log")).to_pydict()
    last = max(pq.read_table(os.path.join(tiny_dir, "run_log.parquet")).column("run_id").to_pylist())
    runs = sorted(zip(log["run_id"], log["rows_311"]))
    # Both runs were logged in the same warehouse after the logged history; the second found
    # every landed request page already loaded and added nothing.
    assert [r for r, _ in runs] == [last + 1, last + 2]
    assert runs[0][1] > 0 and runs[1][1] == 0
