"""Data-quality expectations on silver, evaluated in one pass per day.

Four columns must never be NULL and ``unit_price`` must be at least zero.
The range rule is inclusive and ignores NULL and NaN (Spark orders NaN above
every number, so NaN is excluded explicitly).  A failed expectation becomes
an alert row; it never stops later steps and never drops rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.silver import with_day

DAY = ["year", "month", "day"]
NOT_NULL_COLUMNS = ["user_id", "product_id", "date_id", "event_ts"]
BETWEEN_COLUMN = "unit_price"
BETWEEN_MIN = 0.0


def _between_fails():
    price = F.col(BETWEEN_COLUMN)
    return price.isNotNull() & ~F.isnan(price) & (price < F.lit(BETWEEN_MIN))


def _counts():
    aggs = [F.count_if(F.col(c).isNull()).alias(f"_nn_{c}") for c in NOT_NULL_COLUMNS]
    aggs.append(F.count_if(_between_fails()).alias(f"_bt_{BETWEEN_COLUMN}"))
    return aggs


def _rows(aggregated: DataFrame, keys: list[str]) -> DataFrame:
    entries = [F.struct(F.lit("not_null").alias("expectation"), F.lit(c).alias("column_name"),
                        F.col(f"_nn_{c}").alias("unexpected")) for c in NOT_NULL_COLUMNS]
    entries.append(F.struct(F.lit("between").alias("expectation"),
                            F.lit(BETWEEN_COLUMN).alias("column_name"),
                            F.col(f"_bt_{BETWEEN_COLUMN}").alias("unexpected")))
    out = aggregated.select(*keys, F.inline(F.array(*entries)))
    return out.withColumn("unexpected", F.col("unexpected").cast("bigint")) \
        .withColumn("success", F.col("unexpected") == 0)


def daily_checks(silver: DataFrame) -> DataFrame:
    """Five expectation rows per silver day: expectation, column_name, unexpected, success."""
    return _rows(with_day(silver).groupBy(*DAY).agg(*_counts()), DAY)


def suite(day_rows: DataFrame) -> DataFrame:
    """The five expectations over the given rows in one global aggregate (empty input passes)."""
    return _rows(day_rows.agg(*_counts()), [])


def quality_alerts(checks: DataFrame) -> DataFrame:
    """One alert row per failed (day, expectation, column)."""
    return checks.where(~F.col("success")).select(
        F.lit("quality").alias("alert_type"), *DAY, "expectation", "column_name",
        F.lit(None).cast("bigint").alias("file_id"))
