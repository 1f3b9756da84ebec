"""Landing, bronze I/O and bronze reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.stamps import event_stamp
from ledgerlake.jobs import common
from ledgerlake.operators import bronze_reports as reports
from ledgerlake.operators import landing
from ledgerlake.operators.persons import resolve_persons
from ledgerlake.operators.silver import SILVER_COLUMNS, SILVER_SCHEMA
from ledgerlake.plans.storage import scan_day, write_days
from ledgerlake.session import checkpoint_dir, scratch_path
from ledgerlake.sources import bronze
from ledgerlake.sources.tables import read_table

DAY = ["year", "month", "day"]


def _batches(spark: SparkSession, root: str) -> DataFrame:
    return landing.enrich_batches(read_table(spark, root, "api_responses"),
                                  read_table(spark, root, "batch_draws"),
                                  read_table(spark, root, "product_catalog"))


def api_response_parse(spark: SparkSession, root: str) -> DataFrame:
    return landing.response_elements(read_table(spark, root, "api_responses"))


def catalog_enrich(spark: SparkSession, root: str) -> DataFrame:
    rows = _batches(spark, root).select(
        "response_id", "product_id", "quantity", "product_name", "unit_price",
        F.posexplode("items").alias("position", "item"))
    user = bronze.field("id", "rec")
    rows = rows.withColumn("rec", F.try_variant_get("item", "$", "map<string,variant>"))
    from ledgerlake.functions.variants import string_value
    return rows.select("response_id", "position", string_value(user).alias("user_id"),
                       "product_id", "quantity", "product_name", "unit_price")


def land_responses(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Land every usable, drawn response under ``target`` and return the landed record rows."""
    landed = landing.land(_batches(spark, root)).persist()
    envelopes = landing.latest_per_path(landed)
    bronze.write_envelopes(envelopes, target, ["year", "month", "day", "hour"])
    rows = landing.landed_rows(landed)
    return rows


def bronze_landing(spark: SparkSession, root: str) -> DataFrame:
    """Land captured API responses as hourly envelopes; return one row per landed record."""
    return land_responses(spark, root, scratch_path(spark, "bronze-landing"))


def event_time_stamp(spark: SparkSession, root: str) -> DataFrame:
    files = common.envelopes(spark, root).select("file_id", "written_at").dropDuplicates(["file_id"])
    return files.select("file_id", "written_at", event_stamp(F.col("written_at")).alias("stamp"))


def rewrite_bronze(spark: SparkSession, files: DataFrame, target: str,
                   table: str = bronze.ENVELOPE_KEY) -> DataFrame:
    """Write one envelope per live file under ``target/<table>/source=/year=/month=/day=/hour=``.

    Returns the written envelopes read back: source, path, file_id, n_records.
    """
    parsed = bronze.with_path_parts(bronze.parse_envelopes(files))
    items = F.coalesce(F.col("items"), F.array().cast("array<variant>"))
    out = parsed.select(bronze.envelope_body(items).alias("body"), "source", "year", "month",
                        "day", "hour")
    bronze.write_envelopes(out, f"{target}/{table}", ["source", "year", "month", "day", "hour"])
    back = bronze.read_envelope_files(spark, f"{target}/{table}")
    n = F.size(F.try_variant_get(F.try_parse_json("body"), f"$.{bronze.ENVELOPE_KEY}",
                                 "array<variant>"))
    path = F.format_string(f"{table}/source=%s/year=%d/month=%d/day=%d/hour=%d.json",
                           "source", "year", "month", "day", "hour")
    written = back.select("source", path.alias("path"), n.cast("bigint").alias("n_records"))
    return written.join(files.select("path", "file_id"), "path", "left") \
        .select("source", "path", "file_id", "n_records")


def bronze_write(spark: SparkSession, root: str) -> DataFrame:
    """Re-land the live envelopes under a fresh root, replacing earlier writes of a path."""
    return rewrite_bronze(spark, common.live_files(spark, root), scratch_path(spark, "bronze"))


def _latest_live_hour(files: DataFrame) -> tuple[str, int, int, int, int] | None:
    parts = bronze.with_path_parts(files.select("source", "path"))
    row = parts.agg(F.max(F.struct("year", "month", "day", "hour", "source")).alias("h")).first()
    if row is None or row["h"] is None:
        return None
    h = row["h"]
    return h["source"], h["year"], h["month"], h["day"], h["hour"]


def read_hour(files: DataFrame, source: str, year: int, month: int, day: int,
              hour: int) -> DataFrame:
    """The live envelope of one source and path hour, record by record (untyped)."""
    p = bronze.path_number
    chosen = files.where((F.col("source") == source) & (p("path", "year") == year)
                         & (p("path", "month") == month) & (p("path", "day") == day)
                         & (p("path", "hour") == hour))
    return reports.read_record_rows(bronze.envelope_records(chosen, outer=True))


def bronze_read_hour(spark: SparkSession, root: str) -> DataFrame:
    """Read the latest live hour of bronze, record by record, for validation."""
    files = common.live_files(spark, root)
    chosen = _latest_live_hour(files)
    if chosen is None:
        return read_hour(files, "", 0, 0, 0, 0)
    return read_hour(files, *chosen)


def scan_bronze_day(files: DataFrame, year: int, month: int, day: int) -> DataFrame:
    """Every record of the live files of one path day, across hours and sources."""
    p = bronze.path_number
    chosen = files.where((p("path", "year") == year) & (p("path", "month") == month)
                         & (p("path", "day") == day))
    return reports.scan_rows(bronze.envelope_records(chosen))


def bronze_scan_day(spark: SparkSession, root: str) -> DataFrame:
    """Scan the latest path day of bronze as records."""
    files = common.live_files(spark, root)
    chosen = _latest_live_hour(files)
    if chosen is None:
        return scan_bronze_day(files, 0, 0, 0)
    return scan_bronze_day(files, chosen[1], chosen[2], chosen[3])


def envelope_unnest(spark: SparkSession, root: str) -> DataFrame:
    return reports.envelope_items(common.records(spark, root))


def api_fetch_failures(spark: SparkSession, root: str) -> DataFrame:
    return reports.fetch_outcomes(read_table(spark, root, "api_responses"))


def bronze_hour_coverage(spark: SparkSession, root: str) -> DataFrame:
    return reports.hour_coverage(common.live_paths(spark, root))


def rewritten_hours(spark: SparkSession, root: str) -> DataFrame:
    return reports.rewritten_paths(common.envelopes(spark, root))


def missed_run_report(spark: SparkSession, root: str) -> DataFrame:
    runs = read_table(spark, root, "hourly_runs")
    return reports.run_issues(runs, common.live_paths(spark, root))


def late_record_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.late_records(common.records(spark, root))


def field_type_history(spark: SparkSession, root: str) -> DataFrame:
    """The JSON types that every API field has had, and since when."""
    return reports.field_types(common.records(spark, root))


def person_resolution(spark: SparkSession, root: str) -> DataFrame:
    """The person behind each record, found by ids and emails that records share."""
    checkpoint_dir(spark)
    return resolve_persons(common.records(spark, root))


def duplicate_record_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.duplicate_records(common.records(spark, root))


def catalog_price_consistency(spark: SparkSession, root: str) -> DataFrame:
    catalog = read_table(spark, root, "product_catalog")
    return reports.price_consistency(common.silver(spark, root), catalog)


def date_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    dates, _ = reports.key_collisions(common.silver(spark, root))
    return dates.select("date_id", *DAY, "rows")


def location_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    _, locations = reports.key_collisions(common.silver(spark, root))
    return locations.select("location_id", "address", "street_address", "postal_code", "city",
                            "state", "country", "rows")


def table_append(spark: SparkSession, root: str) -> DataFrame:
    """Append silver to an empty day-partitioned table and count the rows of each stored day."""
    path = scratch_path(spark, "silver-append")
    write_days(common.silver(spark, root), path, mode="append")
    stored = spark.read.schema(SILVER_SCHEMA).parquet(path)
    return stored.groupBy(*DAY).agg(F.count(F.lit(1)).alias("rows"))


def table_scan_day(spark: SparkSession, root: str) -> DataFrame:
    """Store silver by day, then read back only the latest day's partition."""
    path = scratch_path(spark, "silver-scan")
    write_days(common.silver(spark, root), path, mode="replace")
    stored = spark.read.schema(SILVER_SCHEMA).parquet(path)
    chosen = common.latest_day(stored) or (0, 0, 0)
    return scan_day(spark, path, *chosen, schema=SILVER_SCHEMA).select(*SILVER_COLUMNS)


#: Keys whose values never leave the original bronze.
SECRET_KEYS = ("password", "ssn", "credit_card", "iban")


def bronze_secret_scrub(spark: SparkSession, root: str) -> DataFrame:
    """Copy every live envelope with its secrets masked; return the records of the copy."""
    target = scratch_path(spark, "bronze-scrubbed")
    parts = ["source", *DAY, "hour"]
    files = bronze.with_path_parts(bronze.parse_envelopes(common.live_files(spark, root)))
    bronze.write_envelopes(files.withColumn("body", bronze.mask_secrets(F.col("items"), SECRET_KEYS)), target, parts)
    copy = bronze.read_envelope_files(spark, target)
    path = F.format_string(f"{bronze.ENVELOPE_KEY}/source=%s/year=%d/month=%d/day=%d/hour=%d.json", *parts)
    rows = bronze.envelope_records(copy.withColumn("path", path), outer=True)
    return rows.select("path", "position", F.to_json("item").alias("record"))
