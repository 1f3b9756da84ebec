"""Silver: the typed, flat sales table built from bronze records.

One row per object record of the live files, invalid and repeated records
included; nothing is filtered or deduplicated here (gold does that).  Only
18 of the 49 record keys survive, so passwords, card numbers and the other
personal fields never reach silver.  The event day comes from the record's
``event_ts``, never from the bronze path: a batch that crosses midnight
feeds two silver days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.keys import date_key, location_key
from ledgerlake.functions.stamps import calendar_date, event_date
from ledgerlake.functions.variants import (lenient_text, number_as_double, raw_text,
                                           string_value, whole_number_as_long)
from ledgerlake.sources.bronze import envelope_records, field

DAY = ["year", "month", "day"]

# Record keys kept for silver, with their silver names, in silver order.
PROJECTED_FIELDS = [
    ("id", "user_id"), ("first_name", "firstname"), ("last_name", "lastname"),
    ("gender", "gender"), ("job", "job"), ("ipv4", "ip_address"), ("dob", "dob"),
    ("address", "address"), ("street_address", "street_address"), ("city", "city"),
    ("state", "state"), ("postal_code", "postal_code"), ("country", "country"),
    ("product_id", "product_id"), ("product_name", "product_name"),
    ("unit_price", "unit_price"), ("quantity", "quantity"), ("event_ts", "event_ts"),
]

_TEXT = ["user_id", "firstname", "lastname", "gender", "job", "ip_address", "address",
         "street_address", "city", "state", "postal_code", "country", "product_id",
         "product_name"]

SILVER_KEYS = [key for key, _ in PROJECTED_FIELDS]

# Record keys of the text columns.
TEXT_KEYS = [key for key, name in PROJECTED_FIELDS if name in _TEXT]

SILVER_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("firstname", T.StringType()),
    T.StructField("lastname", T.StringType()), T.StructField("gender", T.StringType()),
    T.StructField("job", T.StringType()), T.StructField("ip_address", T.StringType()),
    T.StructField("date_of_birth", T.DateType()), T.StructField("address", T.StringType()),
    T.StructField("street_address", T.StringType()), T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()), T.StructField("postal_code", T.StringType()),
    T.StructField("country", T.StringType()), T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()), T.StructField("unit_price", T.DoubleType()),
    T.StructField("quantity", T.LongType()), T.StructField("event_ts", T.DateType()),
    T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()), T.StructField("location_id", T.StringType()),
    T.StructField("date_id", T.StringType()),
])
SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]


def project_record(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The 18 kept keys of each object record, raw and untyped, under their silver names.

    JSON strings are kept exactly, other non-null values become their JSON
    text and missing keys or nulls give NULL.
    """
    keep = keep if keep is not None else ["file_id", "position"]
    objects = records.where(F.col("rec").isNotNull())
    return objects.select(*keep, *[raw_text(field(src)).alias(dst) for src, dst in PROJECTED_FIELDS])


def typed_dates(rec: str = "rec") -> dict[str, Column]:
    """Birth date and event date of a record (NULL unless well-formed and real)."""
    return {"date_of_birth": calendar_date(string_value(field("dob", rec))),
            "event_date": event_date(string_value(field("event_ts", rec)))}


def build_silver(records: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Flatten object records into the 23 silver columns (plus ``extra`` passthrough columns).

    Text columns keep JSON strings exactly and take the JSON text of a
    number; other types give NULL.  ``unit_price`` needs a JSON number and
    ``quantity`` a whole one.  The plan is a single narrow projection.
    """
    return silver_values(records.where(F.col("rec").isNotNull()), extra)


def silver_values(records: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The silver columns of every record, all empty where it is no object."""
    extra = extra or []
    names = dict((dst, src) for src, dst in PROJECTED_FIELDS)
    dates = typed_dates()
    typed = records.select(
        *extra,
        *[lenient_text(field(names[c])).alias(c) for c in _TEXT],
        dates["date_of_birth"].alias("date_of_birth"),
        number_as_double(field("unit_price")).alias("unit_price"),
        whole_number_as_long(field("quantity")).alias("quantity"),
        dates["event_date"].alias("event_ts"),
    )
    typed = typed.withColumns({
        "year": F.year("event_ts"), "month": F.month("event_ts"), "day": F.dayofmonth("event_ts"),
    })
    typed = typed.withColumns({"location_id": location_key(), "date_id": date_key()})
    return typed.select(*extra, *SILVER_COLUMNS)


def silver_of_files(files: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Silver rows of every record of the given files; numbers in text columns keep their characters."""
    return build_silver(envelope_records(files, as_text=TEXT_KEYS, fields=SILVER_KEYS), extra)


def projected_files(files: DataFrame) -> DataFrame:
    """The 18 kept keys of every object record of the given files, numbers as they were written."""
    return project_record(envelope_records(files, as_text=[key for key, _ in PROJECTED_FIELDS], nested=True))


def with_day(df: DataFrame) -> DataFrame:
    """Rows that belong to a day (year, month and day all present)."""
    return df.where(F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("day").isNotNull())


def silver_difference(rows: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Silver rows that one choice of bronze files gives more often than another, with how many more.

    ``before`` and ``after`` name the live files of two versions, ``rows`` has the bodies.  Files that
    both hold give the same rows, so only the others are parsed.
    """
    came, went = after.join(before, "file_id", "left_anti"), before.join(after, "file_id", "left_anti")
    changed = came.select("file_id", F.lit(1).alias("copies")).unionByName(went.select("file_id", F.lit(-1).alias("copies")))
    files = rows.select("file_id", "body").join(changed, "file_id").dropDuplicates(["file_id"])
    more = silver_of_files(files, extra=["copies"]).groupBy(*SILVER_COLUMNS).agg(F.sum("copies").alias("copies"))
    change = F.when(F.col("copies") > 0, "added").otherwise("removed")
    return more.where("copies != 0").select(*SILVER_COLUMNS, change.alias("change"), F.abs("copies").alias("copies"))
