"""The corpus operators applied to the tables of a data folder.

Every job takes ``(spark, data_dir)``, reads whole tables below ``data_dir`` and returns one row for each
input row or result, with checksums in place of bulky contents such as token ids and payloads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.common import stored
from civicflow.llm.decontamination import find_leaks
from civicflow.llm.fingerprints import fingerprint_groups
from civicflow.llm.html_text import extract_text
from civicflow.llm.jaccard import near_duplicates
from civicflow.llm.language_model import score_texts
from civicflow.llm.packing import pack, token_pieces
from civicflow.llm.quality import Classifier, fit_classifier, score_quality
from civicflow.llm.sharding import shard_documents
from civicflow.llm.similar_vectors import most_similar
from civicflow.llm.source_divergence import source_divergence
from civicflow.llm.spelling import spelling_variants, word_counts
from civicflow.llm.token_files import read_token_files, write_token_files
from civicflow.llm.tokens import default_tokenizer
from civicflow.llm.warc import read_archives, write_archives

NGRAM_WORDS = 4
SIMILAR_PERCENT = 85
SEQUENCE_TOKENS = 4096
PACKED_END = 1
FILED_END = 2
NEIGHBOURS = 20
SHARDS = 16
TERM_DOCUMENTS = 10
TOP_TERMS = 10
FINGERPRINT_WORDS = 3
#: Words with fewer letters or occurrences are no spelling variants, and a form is this much more frequent.
VARIANT_LETTERS, VARIANT_COUNT, FORM_TIMES = 7, 2, 10
#: One word in so many loses a letter, so that there are misspellings to find.
DAMAGED_ONE_IN = 31
CRAWL_DATE = "2025-01-01T00:00:00Z"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A fixed fold of each document, by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document by a model of the training folds; fold 2 of 7 is held out."""
    docs = _table(spark, data_dir, "documents")
    scored = score_texts(docs, _fold(7) != 2, topic="lang")
    return scored.withColumn("held_out", F.coalesce(_fold(7) == 2, F.lit(False)))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-equal texts that each document belongs to."""
    return near_duplicates(_table(spark, data_dir, "documents"), NGRAM_WORDS, SIMILAR_PERCENT)


def packed_sequences(spark: SparkSession, data_dir: str, docs: DataFrame | None = None) -> DataFrame:
    """Where each piece of each document stands in training sequences of ``SEQUENCE_TOKENS`` tokens."""
    docs = _table(spark, data_dir, "documents") if docs is None else docs
    pieces = token_pieces(docs, default_tokenizer(), PACKED_END, SEQUENCE_TOKENS)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS)


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to files of token ids and list what the files hold."""
    files = write_token_files(_table(spark, data_dir, "documents"), default_tokenizer(), FILED_END)
    return read_token_files(spark, files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest vectors of every twentieth vector among all others."""
    vectors = _table(spark, data_dir, "embeddings")
    return most_similar(vectors, vectors.where("vec_id % 20 = 0"), NEIGHBOURS)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold questions of the benchmark, also re-parameterised ones."""
    return find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC and list what the archives hold."""
    archives = write_archives(_table(spark, data_dir, "pages"), CRAWL_DATE)
    return read_archives(spark, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in ``SHARDS`` shards of nearly equal bytes, equal texts together."""
    return shard_documents(_table(spark, data_dir, "documents"), SHARDS).withColumns(
        {"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def quality_model(spark: SparkSession, data_dir: str, docs: DataFrame) -> Classifier:
    """A classifier of the labels; those of fold 1 of 3 are held out."""
    labels = _table(spark, data_dir, "labels").where(_fold(3) != 1).select("doc_id", F.col("quality").alias("label"))
    return fit_classifier(docs, labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by a classifier of the labels."""
    docs = _table(spark, data_dir, "documents")
    scored = score_quality(docs, quality_model(spark, data_dir, docs))
    return scored.withColumns({"held_out": F.coalesce(_fold(3) == 1, F.lit(False)), "predicted": (F.col("score") >= 0.5).cast("int")})


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(_table(spark, data_dir, "pages"))


def divergent_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the words of each source are from those of the others, and the words that set it apart."""
    return source_divergence(_table(spark, data_dir, "documents"), TERM_DOCUMENTS, TOP_TERMS)


def fingerprint_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of close fingerprints that it belongs to."""
    return fingerprint_groups(_table(spark, data_dir, "documents"), FINGERPRINT_WORDS)


def misspelled_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of all documents, each with the spelling that it probably stands for."""
    words = word_counts(_table(spark, data_dir, "documents"), VARIANT_LETTERS, VARIANT_COUNT, DAMAGED_ONE_IN)
    return spelling_variants(stored(words, "word-counts"), FORM_TIMES)
