"""Stored tables partitioned by event day.

Tables are Parquet folders partitioned by ``year, month, day``.  Writes use
the ``rebalance`` hint on the day columns: adaptive execution groups a day's
rows into few files but splits a large day across tasks, so neither tiny
files nor one task per day appear.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DAY = ["year", "month", "day"]


def write_days(df: DataFrame, path: str, mode: str = "replace", fmt: str = "parquet",
               partition_cols: list[str] | None = None) -> None:
    """Write ``df`` partitioned by day.

    ``mode="replace"`` overwrites only the day partitions present in ``df``
    (dynamic partition overwrite), so re-running a day is idempotent;
    ``mode="append"`` adds files and never replaces anything.
    """
    cols = partition_cols or DAY
    writer = df.hint("rebalance", *cols).write.format(fmt).partitionBy(*cols)
    if mode == "replace":
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(path)
    elif mode == "append":
        writer.mode("append").save(path)
    else:
        raise ValueError(f"unknown write mode {mode!r}")


def read_table_path(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """A stored table, or no rows if nothing was ever written there; other errors are raised."""
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def scan_day(spark: SparkSession, path: str, year: int, month: int, day: int,
             fmt: str = "parquet", schema: T.StructType | None = None) -> DataFrame:
    """One day of a stored table; the equality predicates become partition filters.

    With a schema, a table that has no rows or was never written gives no rows.
    """
    df = read_or_empty(spark, path, schema, fmt) if schema else read_table_path(spark, path, fmt)
    return df.where((F.col("year") == year) & (F.col("month") == month) & (F.col("day") == day))


def clear_days(spark: SparkSession, path: str, schema, days, fmt: str = "parquet") -> None:
    """Empty the given ``(year, month, day)`` partitions of a stored table.

    Dynamic overwrite only replaces partitions that receive rows, so a day
    whose rows all went away is emptied with a static-partition
    ``INSERT OVERWRITE`` of no rows through a temporary external table entry;
    dropping that entry leaves the data in place.
    """
    if not days:
        return
    import uuid

    name = f"ledgerlake_clear_{uuid.uuid4().hex[:12]}"
    # Day columns are text here, as only text partitions can be named NULL; the folders are the same.
    cols = ", ".join(f"`{f.name}` {'string' if f.name in DAY else f.dataType.simpleString()}" for f in schema.fields)
    data_cols = [f for f in schema.fields if f.name not in DAY]
    empty = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in data_cols)
    spark.sql(f"CREATE TABLE {name} ({cols}) USING {fmt} PARTITIONED BY (year, month, day) "
              f"LOCATION '{path}'")
    try:
        for year, month, day in days:
            parts = ("NULL" if part is None else f"'{int(part)}'" for part in (year, month, day))
            chosen = ", ".join(f"{column}={part}" for column, part in zip(DAY, parts))
            spark.sql(f"INSERT OVERWRITE {name} PARTITION ({chosen}) SELECT {empty} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def filled_days(df: DataFrame) -> set[tuple]:
    """The different ``(year, month, day)`` of a table."""
    return {tuple(row) for row in df.select(*DAY).distinct().collect()}


def replace_days(df: DataFrame, path: str, days, filled: set[tuple] | None = None) -> None:
    """Make the given ``(year, month, day)`` partitions hold just the rows of ``df``, also if a day has none.

    ``df`` has no rows of other days.  ``filled`` names the days that it has rows of, where the
    caller knows them; otherwise ``df`` is evaluated once more to find out.
    """
    write_days(df, path, mode="replace")
    filled = filled_days(df) if filled is None else filled
    clear_days(df.sparkSession, path, df.schema, [day for day in days if day not in filled])
