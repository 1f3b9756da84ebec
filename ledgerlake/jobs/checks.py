"""Contract validation and data-quality jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.contract import CONTRACT_FIELDS
from ledgerlake.jobs import common
from ledgerlake.operators import quality, validation
from ledgerlake.operators.silver import silver_of_files
from ledgerlake.plans import runs
from ledgerlake.plans.layout import Warehouse
from ledgerlake.session import scratch_path
from ledgerlake.sources.bronze import envelope_records
from ledgerlake.sources.tables import read_table

DAY = ["year", "month", "day"]


def _violations(spark: SparkSession, root: str, rules) -> DataFrame:
    return validation.violations(envelope_records(common.live_files(spark, root), fields=CONTRACT_FIELDS), rules)


def contract_fields(spark: SparkSession, root: str) -> DataFrame:
    return _violations(spark, root, ["fields"])


def contract_uuid(spark: SparkSession, root: str) -> DataFrame:
    return _violations(spark, root, ["uuid"])


def contract_email(spark: SparkSession, root: str) -> DataFrame:
    return _violations(spark, root, ["email"])


def contract_ip(spark: SparkSession, root: str) -> DataFrame:
    return _violations(spark, root, ["ip"])


def contract_url(spark: SparkSession, root: str) -> DataFrame:
    return _violations(spark, root, ["url"])


def contract_date(spark: SparkSession, root: str) -> DataFrame:
    return _violations(spark, root, ["date"])


def validate_files(spark: SparkSession, files: DataFrame, out: str) -> DataFrame:
    """Store violation rows, verdicts and alerts of ``files`` under ``out``; return the verdicts."""
    verdict = runs.store_verdicts(spark, files, f"{out}/violations", f"{out}/verdicts")
    validation.contract_alerts(verdict).write.mode("overwrite").parquet(f"{out}/alerts")
    return verdict


def envelope_validation(spark: SparkSession, root: str) -> DataFrame:
    """Validate every live envelope: verdicts returned, violations and alerts stored."""
    return validate_files(spark, common.live_files(spark, root), scratch_path(spark, "validation"))


def batch_verdict(spark: SparkSession, root: str) -> DataFrame:
    judged = validation.judge_records(common.live_files(spark, root))
    return validation.verdicts(judged).select("file_id", "records", "bad_records", "valid")


def batch_non_empty(spark: SparkSession, root: str) -> DataFrame:
    shapes = validation.file_shapes(common.live_files(spark, root))
    return shapes.select("file_id", "path", F.col("status").isNull().alias("non_empty"))


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    return validation.schema_drift(common.records(spark, root))


def silver_quality_check(spark: SparkSession, root: str) -> DataFrame:
    """Five expectations per silver day; failed ones are stored as alert rows."""
    checks = quality.daily_checks(common.silver(spark, root))
    out = scratch_path(spark, "quality")
    checks.write.mode("overwrite").parquet(f"{out}/checks")
    stored = spark.read.parquet(f"{out}/checks")
    quality.quality_alerts(stored).write.mode("overwrite").parquet(f"{out}/alerts")
    return stored.select(*DAY, "expectation", "column_name", "unexpected", "success")


def expect_not_null(spark: SparkSession, root: str) -> DataFrame:
    checks = quality.daily_checks(common.silver(spark, root))
    return (checks.where(F.col("expectation") == "not_null")
            .select(*DAY, "column_name", "unexpected", "success"))


def expect_between(spark: SparkSession, root: str) -> DataFrame:
    checks = quality.daily_checks(common.silver(spark, root))
    return checks.where(F.col("expectation") == "between").select(*DAY, "unexpected", "success")


def quality_suite_for_day(silver: DataFrame, year: int, month: int, day: int) -> DataFrame:
    rows = silver.where((F.col("year") == year) & (F.col("month") == month) & (F.col("day") == day))
    return quality.suite(rows)


def quality_suite(spark: SparkSession, root: str) -> DataFrame:
    """The five expectations on the latest silver day, in one pass."""
    silver = common.silver(spark, root)
    chosen = common.latest_day(silver) or (1970, 1, 1)
    return quality_suite_for_day(silver, *chosen)


def quality_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alert rows for failed expectations and invalid envelopes."""
    files = common.live_files(spark, root)
    failed = quality.quality_alerts(quality.daily_checks(silver_of_files(files)))
    verdict = validation.verdicts(validation.judge_records(files))
    return failed.unionByName(validation.contract_alerts(verdict))


def silver_clean_build(spark: SparkSession, root: str) -> DataFrame:
    """Silver of the records that keep the contract; the others are stored in quarantine with reasons."""
    warehouse = Warehouse(scratch_path(spark, "clean"))
    return runs.clean_build(spark, common.live_files(spark, root), warehouse)


def quarantine_reload(spark: SparkSession, root: str) -> DataFrame:
    """Build clean silver, then mend what is known of the quarantined records and load those now clean."""
    warehouse = Warehouse(scratch_path(spark, "reload"))
    files = common.live_files(spark, root)
    runs.clean_build(spark, files, warehouse)
    return runs.reload_quarantine(spark, files, read_table(spark, root, "product_catalog"), warehouse)
