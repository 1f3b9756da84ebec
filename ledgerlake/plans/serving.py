"""Serving: gold tables registered in a catalog database, and caller-defined gold loads."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.gold import GOLD_TABLES, build_gold
from ledgerlake.operators.silver import SILVER_SCHEMA
from ledgerlake.plans.layout import Warehouse
from ledgerlake.plans.storage import read_or_empty, scan_day, write_days

SERVING_DATABASE = "analytics"


def serving_name(gold_name: str) -> str:
    return gold_name[len("gold_"):] if gold_name.startswith("gold_") else gold_name


def register_gold(spark: SparkSession, warehouse: Warehouse,
                  database: str = SERVING_DATABASE) -> DataFrame:
    """Register the five gold locations as ``<database>.<name without gold_>``.

    Creates the database if absent, registers each stored location as an
    external table and discovers existing partitions so the tables do not read
    empty.  An external table of the same name gives way, which leaves its data
    in place; a managed one would lose it, so it is an error.  Returns one row
    per table with its row count read through the catalog.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    schemas = {name: table.schema for name, table in build_gold(spark.createDataFrame([], SILVER_SCHEMA)).items()}
    counts = []
    for gold in GOLD_TABLES:
        name = f"{database}.{serving_name(gold)}"
        if spark.catalog.tableExists(name):
            if spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(f"{name} is not an external table; registering would delete its data")
            spark.sql(f"DROP TABLE {name}")
        columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schemas[gold])
        spark.sql(f"CREATE TABLE {name} ({columns}) USING {warehouse.fmt} PARTITIONED BY (year, month, day) "
                  f"LOCATION '{warehouse.gold(gold)}'")
        spark.catalog.recoverPartitions(name)
        counts.append(spark.table(name).agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(database).alias("database"),
                              F.lit(serving_name(gold)).alias("table_name"), "row_count"))
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


def load_gold(spark: SparkSession, silver_path: str, year: int, month: int, day: int,
              query: Callable[[DataFrame], DataFrame] | str, target: str) -> DataFrame:
    """Scan one stored silver day, apply ``query`` and append its result to ``target``.

    ``query`` is a DataFrame function or SQL text that names the day's rows
    as ``{src}``.  The result must carry ``year, month, day``.
    """
    src = scan_day(spark, silver_path, year, month, day, schema=SILVER_SCHEMA)
    result = spark.sql(query, src=src) if isinstance(query, str) else query(src)
    write_days(result, target, mode="append")
    return read_or_empty(spark, target, result.schema).select(*result.columns)
