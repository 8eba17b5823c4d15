"""Operators with Python steps as the first work of a session whose workers don't find the package by themselves."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest

import civicflow

START = """
import datetime as dt, sys
sys.path.insert(0, sys.argv[1])
from civicflow.session import build_session
spark = build_session("local[2]", "fresh", shuffle_partitions=2)
"""
WORDS = """
from civicflow.llm.spelling import word_counts
docs = spark.createDataFrame([(1, "Harbour lights harbour")], "doc_id long, text string")
print("found", [tuple(row) for row in word_counts(docs, 7, 2, 1 << 40).collect()])
"""
FORECAST = """
from civicflow.operators.forecast import forecast_daily_volume
rows = spark.sql("SELECT 'Bronx' AS borough, date'2024-01-01' + CAST(id AS int) AS complaint_date FROM range(28)")
weather = spark.createDataFrame([], "borough string, obs_date date, temp_max_c double, precipitation_mm double")
print("found", forecast_daily_volume(rows, weather, dt.date(2024, 1, 22), 7, dt.date(2024, 1, 1)).count())
"""


@pytest.mark.parametrize(("code", "found"), [(WORDS, "found [('harbour', 2)]"), (FORECAST, "found 7")])
def test_first_python_step_of_a_session_finds_the_package(tmp_path, code, found):
    source = os.path.dirname(os.path.dirname(civicflow.__file__))
    clean = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    ran = subprocess.run([sys.executable, "-c", START + code, source], cwd=tmp_path, env=clean, capture_output=True, text=True, timeout=300)
    assert found in ran.stdout, ran.stderr[-2000:]
