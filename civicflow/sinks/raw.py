"""Append-only raw tables with per-batch partitions and a log of loaded files.

A raw table is a Parquet folder partitioned by ``batch_id`` and the UTC load
date ``ingest_date``.  Each batch writes the whole folder of its batch id, so
rerunning a batch after a failure, on the same date or a later one, replaces
what it wrote before instead of appending it twice.  The names of the landed files a batch consumed
are written to ``_files/`` under the same batch id; later batches skip them.
An optional history table (the table as it was before this store took over)
is read together with the appended batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.session import join_path

IDS_SCHEMA = T.StructType([
    T.StructField("max_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])

FILES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
])


class RawTable:
    """One raw table: optional history plus appended batches."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 history: DataFrame | None = None, time_column: str = "ingested_at"):
        self.time_column = time_column
        self.spark = spark
        self.path = path
        self.schema = schema
        self.history = history

    @property
    def files_path(self) -> str:
        return join_path(self.path, "_files")

    @property
    def ids_path(self) -> str:
        return join_path(self.path, "_ids")

    HISTORY_BATCH = -1

    def id_floor(self, exclude_batch: int | None = None) -> DataFrame:
        """The largest ingest id in use, outside batch ``exclude_batch``, as a one-column frame.

        Every batch records its largest id when it is appended, and the history
        table's largest id is recorded once, so a new batch never rescans the
        raw table to find where its ids start.
        """
        from civicflow.sinks.files import list_dirs
        if self.history is not None and f"batch_id={self.HISTORY_BATCH}" not in list_dirs(self.spark, self.ids_path):
            self._record_ids(self.history, self.HISTORY_BATCH)
        if not any(n.startswith("batch_id=") for n in list_dirs(self.spark, self.ids_path)):
            return self.spark.createDataFrame([], "ingest_id bigint")
        ids = self.spark.read.schema(IDS_SCHEMA).parquet(self.ids_path)
        if exclude_batch is not None:
            ids = ids.filter(F.col("batch_id") != F.lit(exclude_batch))
        return ids.select(F.col("max_id").alias("ingest_id"))

    def _record_ids(self, rows: DataFrame, batch_id: int) -> None:
        (rows.agg(F.max("ingest_id").cast("long").alias("max_id"))
         .withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.ids_path))

    @property
    def stored_schema(self) -> T.StructType:
        """Columns as stored: the declared ones plus the two partition columns."""
        return T.StructType([*self.schema.fields, T.StructField("batch_id", T.LongType()),
                             T.StructField("ingest_date", T.DateType())])

    def batches(self, batch_id: int | None = None) -> DataFrame:
        """Appended rows (of one batch, or of all); empty when nothing was appended yet."""
        if not self._has_batches():
            return self.spark.createDataFrame([], self.stored_schema)
        df = self.spark.read.schema(self.stored_schema).parquet(self.path)
        return df if batch_id is None else df.filter(F.col("batch_id") == F.lit(batch_id))

    def appended(self, exclude_batch: int | None = None) -> DataFrame | None:
        if not self._has_batches():
            return None
        df = self.spark.read.schema(self.stored_schema).parquet(self.path)
        if exclude_batch is not None:
            df = df.filter(F.col("batch_id") != F.lit(exclude_batch))
        return df.select(*self.schema.fieldNames())

    def batch_ids(self) -> list[int]:
        """Ids of the appended batches, oldest first."""
        from civicflow.sinks.files import list_dirs
        return sorted(int(n.split("=", 1)[1]) for n in list_dirs(self.spark, self.path) if n.startswith("batch_id="))

    def _has_batches(self) -> bool:
        return bool(self.batch_ids())

    def read(self, exclude_batch: int | None = None) -> DataFrame:
        """History and every appended batch (optionally without one batch)."""
        parts = [df for df in (self.history, self.appended(exclude_batch)) if df is not None]
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        shaped = [self._conform(part) for part in parts]
        out = shaped[0]
        for part in shaped[1:]:
            out = out.unionByName(part)
        return out

    def _conform(self, df: DataFrame) -> DataFrame:
        """The declared columns in order; columns the frame lacks are NULL."""
        return df.select(*[
            F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
            for f in self.schema.fields])

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write ``rows`` as batch ``batch_id``, replacing an earlier attempt of the same batch."""
        (rows.select(*self.schema.fieldNames())
         .withColumn("ingest_date", F.to_date(self.time_column))
         .write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("ingest_date").parquet(join_path(self.path, f"batch_id={batch_id}")))
        if "ingest_id" in self.schema.fieldNames():
            self._record_ids(self.batches(batch_id), batch_id)

    def loaded_files(self, exclude_batch: int | None = None) -> DataFrame:
        if not self._has_file_log():
            return self.spark.createDataFrame([], FILES_SCHEMA)
        df = self.spark.read.schema(FILES_SCHEMA).parquet(self.files_path)
        if exclude_batch is not None:
            df = df.filter(F.col("batch_id") != F.lit(exclude_batch))
        return df

    def _has_file_log(self) -> bool:
        from civicflow.sinks.files import list_dirs
        return any(n.startswith("batch_id=") for n in list_dirs(self.spark, self.files_path))

    def next_batch(self) -> int:
        """The id after that of the last batch whose files were recorded.

        A batch that stopped before that gets the same id again, so its rows are replaced.
        """
        from civicflow.sinks.files import list_dirs
        done = [int(n.split("=", 1)[1]) for n in list_dirs(self.spark, self.files_path) if n.startswith("batch_id=")]
        return max(done, default=-1) + 1

    def record_files(self, files: DataFrame, batch_id: int) -> None:
        (files.select("file_name", "landed_at").distinct()
         .withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.files_path))

    def new_files(self, pages: DataFrame, batch_id: int) -> DataFrame:
        """Landed pages whose file name no earlier batch consumed."""
        seen = self.loaded_files(exclude_batch=batch_id).select("file_name")
        return pages.join(seen, "file_name", "left_anti")
