"""From raw documents to training sequences: a chain of corpus operators.

Each stage reads all that the one before kept and is stored before the next begins, so a run that
loses executors repeats one stage at most.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm import jobs
from civicflow.llm.common import stored
from civicflow.llm.decontamination import find_leaks
from civicflow.llm.jaccard import near_duplicates
from civicflow.llm.quality import score_quality

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
#: A document goes if it holds at least this share of a benchmark question.
LEAKED_SHARE = 0.5


def _numbered(docs: DataFrame) -> DataFrame:
    """The rows with a number ``_row`` of their own, as ids may be missing or repeated."""
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")


def _texts(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("_row").alias("doc_id"), "text")


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    return rows.join(dropped.select(F.col("doc_id").alias("_row")).distinct(), "_row", "left_anti").drop("_row")


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects: each row by its own text, null texts as empty ones."""
    rows = _numbered(docs)
    return _without(rows, score_quality(_texts(rows), jobs.quality_model(spark, data_dir, docs)).where("score < 0.5"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the row with the least ``doc_id`` of each group of near duplicates.

    Texts without words have no duplicates and stay.
    """
    rows = _numbered(docs)
    groups = near_duplicates(_texts(rows), SHINGLE_WORDS, SIMILAR_PERCENT)
    placed = groups.select(F.col("doc_id").alias("_row"), "component_id").join(rows.select("_row", "doc_id"), "_row")
    first = placed.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first"))
    return rows.join(first.select("first._row"), "_row", "left_semi").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold ``LEAKED_SHARE`` of a benchmark question or more."""
    benchmark, rows = spark.read.parquet(f"{data_dir}/benchmark.parquet"), _numbered(docs)
    return _without(rows, find_leaks(_texts(rows), benchmark).where(F.col("coverage") >= LEAKED_SHARE))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return jobs.packed_sequences(spark, data_dir, docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline/{name.replace(' ', '-')}")
    return docs
