"""Shared inputs of the jobs: the raw tables and the relations derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicflow.config import DEFAULT, Preset
from civicflow.operators.mart import daily_mart
from civicflow.operators.staging import stage_complaints
from civicflow.operators.weather import stage_weather
from civicflow.sources.tables import read_table


def requests_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "requests_raw")


def observations_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observations_raw")


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stations")


def run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_log")


def request_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "request_pages")


def station_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "station_pages")


def staged(spark: SparkSession, data_dir: str, preset: Preset = DEFAULT) -> DataFrame:
    return stage_complaints(requests_raw(spark, data_dir), preset)


def weather(spark: SparkSession, data_dir: str, preset: Preset = DEFAULT) -> DataFrame:
    return stage_weather(observations_raw(spark, data_dir), stations(spark, data_dir), preset)


def mart(spark: SparkSession, data_dir: str, preset: Preset = DEFAULT) -> DataFrame:
    """The daily mart computed from the raw tables (not a stored snapshot)."""
    return daily_mart(staged(spark, data_dir, preset), weather(spark, data_dir, preset))
