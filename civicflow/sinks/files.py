"""Small helpers over the Hadoop file system of the session (works for any URI scheme)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicflow.session import scratch_path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a frame to a new folder below the shared one and read it back.

    What later steps read several times is computed once, and lost executors don't change it.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def path_below_root(spark: SparkSession, path: str) -> str:
    """The path without scheme and host, encoded as in the paths that Spark reports for its files."""
    fs, hpath = _fs(spark, path)
    return fs.makeQualified(hpath).toUri().getRawPath()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the plain files in ``path`` (empty when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isFile())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file; fails if it already exists."""
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
