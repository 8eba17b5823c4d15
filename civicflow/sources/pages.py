"""Landed feed pages: parsing, validation and loading into the raw tables.

A page row has ``file_name``, ``landed_at`` and ``body`` (the file's text), as
a file source or a stream of landed files provides them.  Request pages are a
JSON array of request objects; station pages are one JSON object with a
``results`` array.  Bodies are parsed with declared schemas on the executors;
nothing is inferred and no page passes through the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.config import FEED_TIMEZONE, REQUEST_FIELDS, TRUNCATE_LENGTH, TRUNCATED_FIELDS
from civicflow.functions.dates import date_flag, parse_feed_timestamp, parse_iso_date, to_zone_wall_clock
from civicflow.functions.text import has_edge_space, strip_unicode, truncate
from civicflow.schemas import READING, REQUEST_PAGE, STATION_BODY
from civicflow.sinks.files import stored

_ARRAY_START = r"\A\s*\["


def latest_landed(pages: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Each distinct file once: the copy that landed last (ties to the larger body).

    The largest (landed_at, body, extra...) struct per file name is the copy
    sought.  A plain ``max`` carries each body once through the map-side
    combine and the shuffle; ``max_by`` would carry it twice, as value and as
    ordering.
    """
    copies = pages.filter(F.col("file_name").isNotNull()).groupBy("file_name").agg(
        F.max(F.struct("landed_at", "body", *extra)).alias("_copy"))
    return copies.select("file_name", "_copy.landed_at", *[f"_copy.{c}" for c in extra], "_copy.body")


def _instant(value: dt.datetime) -> Column:
    """A literal instant; naive values are taken as UTC."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value.astimezone(dt.timezone.utc).replace(tzinfo=None).isoformat(sep=" ")).cast(
        "timestamp_ntz")


def instant_column(value: dt.datetime, session_tz: str) -> Column:
    """A literal TIMESTAMP for an instant, independent of the session zone."""
    return F.convert_timezone(F.lit("UTC"), F.lit(session_tz), _instant(value)).cast("timestamp")


def is_one_value(body: Column) -> Column:
    """True when the whole text is one JSON value: Spark's parsers ignore what follows the first one.

    Inside brackets, and inside braces, such a text is a single element; no other text is in both.
    """
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    member = F.size(F.json_object_keys(F.concat(F.lit('{"v":'), body, F.lit("}")))) == 1
    return F.coalesce(alone & member, F.lit(False))


def landed_files(pages: DataFrame) -> DataFrame:
    """Name and last landing time of each file; the files' contents aren't read."""
    return pages.filter(F.col("file_name").isNotNull()).groupBy("file_name").agg(F.max("landed_at").alias("landed_at"))


def parse_request_pages(pages: DataFrame, fail_on_invalid: bool = True) -> DataFrame:
    """One row per record of every page: ``file_name``, ``landed_at``, ``pos`` and the 11 raw fields.

    Absent fields and JSON nulls give NULL; a JSON number gives its text;
    other fields are ignored.  With ``fail_on_invalid`` a page that is not a
    JSON array of objects fails the job.
    """
    parsed = F.from_json(F.col("body"), REQUEST_PAGE)
    ok = F.col("body").rlike(_ARRAY_START) & parsed.isNotNull() & is_one_value(F.col("body"))
    records = F.when(ok, parsed)
    if fail_on_invalid:
        records = records.otherwise(F.raise_error(
            F.concat(F.lit("request page is not a JSON array of records: "), F.col("file_name"))))
    exploded = pages.select("file_name", "landed_at", F.posexplode(records).alias("pos", "record"))
    return exploded.select("file_name", "landed_at", "pos",
                           *[F.col(f"record.{name}").alias(name) for name in REQUEST_FIELDS])


def sanitize_request_fields(records: DataFrame) -> DataFrame:
    """Strip Unicode whitespace from every field, then cut the long text fields."""
    cols = []
    for name in REQUEST_FIELDS:
        value = strip_unicode(F.col(name))
        if name in TRUNCATED_FIELDS:
            value = truncate(value, TRUNCATE_LENGTH)
        cols.append(value.alias(name))
    others = [c for c in records.columns if c not in REQUEST_FIELDS]
    return records.select(*others, *cols)


def _with_ingest_ids(rows: DataFrame, sizes: DataFrame, existing: DataFrame) -> DataFrame:
    """Dense ingest ids above every existing id: files in name order, records in page order.

    ``sizes`` has one row per file with its record count ``_n``.  The files are dealt to tasks by
    ranges of their names.  Each task adds up its own files, and only one total per task passes
    through the driver.  The dealt sizes are stored, so that every later step sees the same ranges.
    """
    spark = rows.sparkSession
    ranges = stored(sizes.select("file_name", F.col("_n").cast("long").alias("_n")).repartitionByRange("file_name")
                    .withColumn("_range", F.spark_partition_id()), "file-sizes")
    starts, start = [], existing.agg(F.max("ingest_id")).first()[0] or 0
    for number, total in sorted(map(tuple, ranges.groupBy("_range").agg(F.sum("_n")).collect())):
        starts.append((number, start))
        start += total
    within = Window.partitionBy("_range").orderBy("file_name").rowsBetween(Window.unboundedPreceding, 0)
    first = (ranges.join(F.broadcast(spark.createDataFrame(starts, "_range int, _start long")), "_range")
             .select("file_name", (F.col("_start") + F.sum("_n").over(within) - F.col("_n")).alias("_start")))
    return rows.join(first, "file_name", "inner").withColumn(
        "ingest_id", F.col("_start") + F.col("pos") + F.lit(1)).drop("_start")


def load_request_pages(pages: DataFrame, existing_ids: DataFrame, run_ts: dt.datetime,
                       session_tz: str, as_of: dt.datetime | None = None,
                       days_back: int | None = None) -> DataFrame:
    """Rows to append to the raw request table for one run.

    Every landed file is taken once (latest copy), every record is sanitized
    and stamped with the run instant and a new ingest id above every id in
    ``existing_ids`` (the raw table or a log of its largest ids), and flagged for a
    future or unparseable created date.  With ``days_back`` only records
    created strictly after midnight ``days_back`` days before the as-of date
    are kept.  Nothing is deduplicated.  ``file_name`` and ``position`` tell where a record came from.
    """
    files = latest_landed(pages)
    records = sanitize_request_fields(parse_request_pages(files))
    as_of_col = (F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz") if as_of is not None
                 else to_zone_wall_clock(instant_column(run_ts, session_tz), session_tz, FEED_TIMEZONE))
    flagged = records.withColumn("date_flag", date_flag(F.col("created_date"), as_of_col))
    if days_back is not None:
        since = F.date_sub(as_of_col.cast("date"), days_back).cast("timestamp_ntz")
        flagged = flagged.filter(parse_feed_timestamp(F.col("created_date")) > since)
    sizes = files.select("file_name", F.json_array_length("body").alias("_n"))
    stamped = _with_ingest_ids(flagged, sizes, existing_ids)
    return stamped.select(
        "ingest_id", instant_column(run_ts, session_tz).alias("ingested_at"), *REQUEST_FIELDS, "date_flag",
        "file_name", F.col("pos").cast("long").alias("position"))


def station_page_is_object(body: Column) -> Column:
    """True when the whole body parses as one JSON object (error pages and cut-off text do not)."""
    kind = F.schema_of_variant(F.try_parse_json(body))
    return F.coalesce(kind.startswith("OBJECT"), F.lit(False)) & is_one_value(body)


def parse_station_pages(pages: DataFrame) -> DataFrame:
    """One row per ``results`` element of every station page that is a JSON object.

    Other pages (error pages, truncated text) contribute nothing; ``{}`` and
    pages without ``results`` contribute nothing.  The reading's date keeps
    its first 10 characters (empty when absent); values are DECIMAL(12,3).
    """
    parsed = F.from_json(F.col("body"), STATION_BODY)
    results = F.when(station_page_is_object(F.col("body")), parsed.getField("results"))
    exploded = pages.select("file_name", "station_id", "landed_at",
                            F.posexplode(results).alias("pos", "r"))
    return exploded.select(
        "file_name", "station_id", "landed_at", "pos",
        F.coalesce(F.substring(F.col("r.date"), 1, 10), F.lit("")).alias("date"),
        F.col("r.datatype").alias("datatype"),
        F.col("r.value").try_cast(READING).alias("value"),
        F.col("r.attributes").alias("attributes"),
    )


def load_station_pages(pages: DataFrame, stations: DataFrame, existing_ids: DataFrame,
                       run_ts: dt.datetime, session_tz: str, as_of: dt.date | None = None,
                       days_back: int | None = None) -> DataFrame:
    """Rows to append to the raw observation table for one run.

    Only configured stations are kept and labelled with their borough.  A
    failed station file is skipped, not fatal.  With ``days_back`` only
    readings dated from ``as_of - days_back`` to ``as_of`` inclusive are kept.
    ``file_name`` and ``position`` tell where a reading came from.
    """
    files = latest_landed(pages, extra=("station_id",))
    labels = stations.select("station_id", "station_name")
    configured = files.join(labels.select("station_id"), "station_id", "left_semi")
    readings = parse_station_pages(configured.select("file_name", "station_id", "landed_at", "body"))
    sizes = readings.groupBy("file_name").agg((F.max("pos") + 1).alias("_n"))
    if days_back is not None:
        day = F.lit(as_of if as_of is not None else run_ts.date())
        readings = readings.filter(parse_iso_date(F.col("date")).between(F.date_sub(day, days_back), day))
    stamped = _with_ingest_ids(readings.join(labels, "station_id", "inner"), sizes, existing_ids)
    return stamped.select(
        "ingest_id", instant_column(run_ts, session_tz).alias("ingested_at"), "station_id",
        "station_name", "date", "datatype", "value", "attributes", "file_name",
        F.col("pos").cast("long").alias("position"))


def station_load_report(pages: DataFrame, stations: DataFrame) -> DataFrame:
    """Per configured station: landed files, failed files and readings yielded."""
    files = latest_landed(pages, extra=("station_id",))
    parsed = F.from_json(F.col("body"), STATION_BODY)
    is_object = station_page_is_object(F.col("body"))
    per_file = files.select(
        "station_id", (~is_object).alias("_failed"),
        F.coalesce(F.size(F.when(is_object, parsed.getField("results"))), F.lit(0)).alias("_rows"),
    ).select("station_id", "_failed", F.greatest(F.col("_rows"), F.lit(0)).alias("_rows"))
    per_station = per_file.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if("_failed").alias("n_failed"),
        F.sum(F.when(~F.col("_failed"), F.col("_rows")).otherwise(0)).alias("n_rows"),
    )
    report = stations.select("station_id", F.col("station_name").alias("borough")).join(
        per_station, "station_id", "left")
    n_files = F.coalesce(F.col("n_files"), F.lit(0)).cast("long")
    n_failed = F.coalesce(F.col("n_failed"), F.lit(0)).cast("long")
    return report.select(
        "station_id", "borough", n_files.alias("n_files"), n_failed.alias("n_failed"),
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
        ((n_files > 0) & (n_failed == 0)).alias("ok"),
    )


def validate_request_pages(pages: DataFrame) -> DataFrame:
    """Per landed request file: is it a JSON array of objects, and how many records are suspect.

    Bodies are parsed to semi-structured values so that value types (string,
    number, null) and unexpected fields can be seen, which a typed schema
    would hide.
    """
    files = latest_landed(pages)
    v = F.try_parse_json(F.col("body"))
    elements = F.try_variant_get(v, "$", "array<variant>")
    valid = elements.isNotNull() & is_one_value(F.col("body")) & F.forall(
        elements, lambda e: F.coalesce(F.schema_of_variant(e).startswith("OBJECT"), F.lit(False)))
    checked = files.select("file_name", valid.alias("valid_json"), elements.alias("_elements"))
    records = checked.filter("valid_json").select(
        "file_name",
        F.explode(F.transform("_elements", lambda e: F.try_variant_get(e, "$", "map<string,variant>")))
        .alias("m"))
    known = F.array(*[F.lit(n) for n in REQUEST_FIELDS])

    def field(name: str) -> Column:
        return F.element_at(F.col("m"), F.lit(name))

    def text(name: str) -> Column:
        return F.try_variant_get(field(name), "$", "string")

    def kind(name: str) -> Column:
        return F.schema_of_variant(field(name))

    missing_key = text("unique_key").isNull() | (strip_unicode(text("unique_key")) == F.lit(""))
    nonstring = F.lit(False)
    padded = F.lit(False)
    for name in REQUEST_FIELDS:
        present = field(name).isNotNull()
        is_string = kind(name) == F.lit("STRING")
        nonstring = nonstring | (present & ~is_string & (kind(name) != F.lit("VOID")))
        padded = padded | (present & is_string & F.coalesce(has_edge_space(text(name)), F.lit(False)))
    overlong = F.lit(False)
    for name in TRUNCATED_FIELDS:
        overlong = overlong | F.coalesce(F.length(strip_unicode(text(name))) > TRUNCATE_LENGTH, F.lit(False))
    extra = F.exists(F.map_keys(F.col("m")), lambda k: ~F.array_contains(known, k))
    flags = records.select(
        "file_name", missing_key.alias("_missing"), nonstring.alias("_nonstring"),
        padded.alias("_padded"), overlong.alias("_overlong"), F.coalesce(extra, F.lit(False)).alias("_extra"))
    counts = flags.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_records"),
        *[F.count_if(f"_{n}").alias(f"n_{k}") for n, k in
          [("missing", "missing_key"), ("nonstring", "nonstring"), ("padded", "padded"),
           ("overlong", "overlong"), ("extra", "extra")]],
    )
    report = checked.select("file_name", "valid_json").join(counts, "file_name", "left")
    count_cols = ["n_records", "n_missing_key", "n_nonstring", "n_padded", "n_overlong", "n_extra"]
    return report.select(
        "file_name", "valid_json",
        *[F.when(F.col("valid_json"), F.coalesce(F.col(c), F.lit(0))).cast("long").alias(c)
          for c in count_cols],
    )
