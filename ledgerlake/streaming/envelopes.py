"""Envelope files arriving as a stream of file rows.

A landing folder receives Parquet files of envelope rows
(``file_id, source, path, written_at, body``).  Two restartable streams read
it: one emits a contract verdict per file, the other keeps silver and gold
current.  Progress lives in checkpoint folders, so a restart resumes where
the previous run stopped and reads no file twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.operators.gold import BUILDERS, GOLD_TABLES
from ledgerlake.operators.silver import SILVER_COLUMNS, SILVER_SCHEMA, silver_of_files
from ledgerlake.operators.validation import file_verdict
from ledgerlake.plans.layout import Warehouse
from ledgerlake.plans.storage import filled_days, read_or_empty, replace_days
from ledgerlake.sources.bronze import current_files

ENVELOPE_ROW_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("source", T.StringType()),
    T.StructField("path", T.StringType()), T.StructField("written_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])
VERDICT_COLUMNS = ["file_id", "path", "written_at", "records", "bad_records", "valid"]
DAY = ["year", "month", "day"]
BYTES_PER_BATCH = 1 << 30
FILES = "file_id long, path string, written_at timestamp_ntz, days array<string>, path_day string"
FACT_DAYS = T.StructType([field for field in SILVER_SCHEMA if field.name in DAY])
ROWS = T.StructType([T.StructField("file_id", T.LongType()), T.StructField("position", T.IntegerType()),
                     *SILVER_SCHEMA.fields, T.StructField("event_day", T.StringType())])


def read_arrivals(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The landing folder as a stream, in micro-batches of up to ``BYTES_PER_BATCH`` or of a given number of files.

    A micro-batch has a price of its own, and rebuilds whole days.  Bounding its size instead of
    its number of files keeps many small files from being paid for again and again.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BYTES_PER_BATCH)
    return (spark.readStream.schema(ENVELOPE_ROW_SCHEMA)
            .option(*limit)
            .option("recursiveFileLookup", "true")
            .parquet(source_dir))


def validate_arrivals(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """Emit one verdict per distinct file as files arrive, however late; return the verdict table.

    Verdicts are stored by the day a file was written.  Copies of a file row share that
    day, so a micro-batch leaves out files with a stored verdict after reading only its
    own days, and a micro-batch that is repeated adds nothing.
    """
    schema = T.StructType([*file_verdict(spark.createDataFrame([], ENVELOPE_ROW_SCHEMA))
                           .select(*VERDICT_COLUMNS).schema.fields, T.StructField("written_day", T.DateType())])

    def emit(batch: DataFrame, _: int) -> None:
        files = batch.withColumn("written_day", F.to_date("written_at"))
        days = [row.written_day for row in files.select("written_day").distinct().collect()]
        judged = read_or_empty(batch.sparkSession, out_dir, schema).where(F.col("written_day").isin(days))
        new = batch.dropDuplicates(["file_id"]).join(judged.select("file_id"), "file_id", "left_anti")
        verdicts = file_verdict(new).select(*VERDICT_COLUMNS, F.to_date("written_at").alias("written_day"))
        verdicts.hint("rebalance", "written_day").write.mode("append").partitionBy("written_day").parquet(out_dir)

    query = (read_arrivals(spark, source_dir, files_per_batch).writeStream.foreachBatch(emit)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return read_or_empty(spark, out_dir, schema).select(*VERDICT_COLUMNS)


def _day_name(day: F.Column) -> F.Column:
    return F.coalesce(F.date_format(day, "yyyy-MM-dd"), F.lit("none"))


def _path_day() -> F.Column:
    parts = F.regexp_extract("path", r"year=\d+/month=\d+/day=\d+", 0)
    return F.when(parts == "", F.lit("none")).otherwise(F.translate(parts, "/=", "--"))


def _names(df: DataFrame, column: str) -> list[str]:
    """The different names of days in a column, which are as few as the days."""
    return [row[0] for row in df.select(column).distinct().collect()]


class SilverRefresher:
    """Keeps silver and gold of a warehouse current from a stream of envelope files.

    A body is parsed once, when its file arrives.  Three tables, to which rows are only ever
    added, make up the state:

    - ``files``, by the day in the path: each path's files with the event days of their records;
    - ``rows``, by event day: silver rows with the file and position that they come from;
    - ``replaced``, by event day: files whose rows a later write of their path replaces.

    A micro-batch looks up its own paths in ``files``, which gives the event days that it
    touches: those of its new rows and those of the files it replaces.  Only their partitions of
    ``rows`` are read to rebuild the silver and gold days, and only for earlier rows: the new ones
    are still in memory and are stored afterwards.  ``files`` is written last.  So a micro-batch
    that is repeated finds the same days to do, and rows stored twice count once.
    """

    def __init__(self, spark: SparkSession, warehouse: Warehouse):
        self.spark = spark
        self.warehouse = warehouse

    def _table(self, name: str) -> str:
        return f"{self.warehouse.root}/refresh/{name}"

    def _read(self, name: str, schema: str | T.StructType, column: str, days: list[str]) -> DataFrame:
        """The partitions of a state table that the given days name."""
        schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return read_or_empty(self.spark, self._table(name), schema).where(F.col(column).isin(days))

    def _add(self, df: DataFrame, name: str, column: str) -> None:
        df.hint("rebalance", column).write.mode("append").partitionBy(column).parquet(self._table(name))

    def new_files(self, batch: DataFrame) -> DataFrame:
        """Files of a micro-batch that are now the live ones of their paths, with the file each replaces."""
        arrived = current_files(batch).withColumn("path_day", _path_day())
        known = current_files(self._read("files", FILES, "path_day", _names(batch.select(_path_day().alias("path_day")), "path_day")))
        known = known.select("path", F.struct("written_at", "file_id").alias("before"), F.col("days").alias("days_before"))
        later = F.col("before").isNull() | (F.struct("written_at", "file_id") > F.col("before"))
        return arrived.join(known, "path", "left").where(later)

    def live_rows(self, days: list[str], new: DataFrame | None = None, replaced: DataFrame | None = None) -> DataFrame:
        """Silver rows of the given event days, from live files alone; other days are not read.

        ``new`` and ``replaced`` are rows of a micro-batch that the state tables don't have yet.
        """
        rows = self._read("rows", ROWS, "event_day", days)
        gone = self._read("replaced", "file_id long, event_day string", "event_day", days)
        rows = rows if new is None else rows.unionByName(new)
        gone = gone if replaced is None else gone.unionByName(replaced)
        return rows.dropDuplicates(["event_day", "file_id", "position"]).join(gone, ["event_day", "file_id"], "left_anti")

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        files = self.new_files(batch).persist()
        rows = silver_of_files(files, extra=["file_id", "position"]).withColumn("event_day", _day_name(F.col("event_ts"))).persist()
        replaced = files.select(F.col("before.file_id").alias("file_id"), F.explode("days_before").alias("event_day")).persist()
        touched = sorted({*_names(rows, "event_day"), *_names(replaced, "event_day")})
        if touched:
            self._rebuild(touched, rows, replaced)
        self._add(rows, "rows", "event_day")
        self._add(replaced, "replaced", "event_day")
        days = rows.groupBy("file_id").agg(F.collect_set("event_day").alias("days"))
        indexed = files.select("file_id", "path", "written_at", "path_day").join(days, "file_id", "left")
        self._add(indexed.withColumn("days", F.coalesce("days", F.array().cast("array<string>"))), "files", "path_day")
        for held in (files, rows, replaced):
            held.unpersist()

    def _rebuild(self, touched: list[str], new: DataFrame, replaced: DataFrame) -> None:
        """Replace the silver and gold partitions of the given days, also of those left without rows."""
        live = self.live_rows(touched, new, replaced).select(*SILVER_COLUMNS).persist()
        filled = filled_days(live)
        days = [(None,) * 3 if name == "none" else tuple(map(int, name.split("-"))) for name in touched]
        replace_days(live, self.warehouse.silver, days, filled)
        for name in GOLD_TABLES:
            dated = [day for day in days if day[0] is not None]
            replace_days(BUILDERS[name](live), self.warehouse.gold(name), dated, filled)
        live.unpersist()

    def run(self, source_dir: str, checkpoint: str, files_per_batch: int | None = None) -> None:
        """Process every file that has arrived since the last run, then stop."""
        query = (read_arrivals(self.spark, source_dir, files_per_batch).writeStream
                 .foreachBatch(self.process)
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    def silver_table(self) -> DataFrame:
        return read_or_empty(self.spark, self.warehouse.silver, SILVER_SCHEMA).select(*SILVER_COLUMNS)

    def day_counts(self) -> DataFrame:
        """Silver and fact rows per silver day (NULL day as its own group)."""
        silver = self.silver_table().groupBy(*DAY).agg(F.count(F.lit(1)).alias("silver_rows"))
        fact = (read_or_empty(self.spark, self.warehouse.gold("gold_sales_fact"), FACT_DAYS)
                .groupBy(*DAY).agg(F.count(F.lit(1)).alias("fact_rows")))
        joined = silver.join(fact, [silver[c].eqNullSafe(fact[c]) for c in DAY], "left")
        return joined.select(*[silver[c] for c in DAY], "silver_rows",
                             F.coalesce(fact["fact_rows"], F.lit(0)).alias("fact_rows"))
