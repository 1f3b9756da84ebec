"""Repair of records that break the contract, where the right value is known and not guessed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.contract import CONTRACT_FIELDS, DECIMAL_FIELDS, INTEGER_FIELDS, NULLABLE_FIELDS
from ledgerlake.functions.variants import as_object, is_json_null, is_json_number, object_fields, string_value
from ledgerlake.operators.validation import with_violations
from ledgerlake.sources.bronze import field

TEXT_FIELDS = [name for name in CONTRACT_FIELDS if name not in DECIMAL_FIELDS | INTEGER_FIELDS]


def record_email(rec: str = "rec") -> Column:
    return F.lower(string_value(field("email", rec)))


def only_ids(clean: DataFrame) -> DataFrame:
    """The id of each email, ignoring case, that only one id goes with: email, only_id."""
    pairs = clean.select(record_email().alias("email"), string_value(field("id")).alias("id"))
    ids = pairs.groupBy("email").agg(F.min("id").alias("only_id"), F.max("id").alias("_last"))
    return ids.where("only_id = _last").drop("_last")


def _only_products(catalog: DataFrame) -> DataFrame:
    """Catalog rows that no other row equals in product_id but for case and outer spaces."""
    rows = catalog.select(F.lower(F.trim("product_id")).alias("product"), F.struct("product_id", "product_name", "unit_price").alias("row"))
    return rows.groupBy("product").agg(F.min("row").alias("row"), F.count("*").alias("_n")).where("_n = 1").drop("_n")


def repair_records(held: DataFrame, ids: DataFrame, catalog: DataFrame) -> DataFrame:
    """Mend the records of ``held`` (file_id, position, record as JSON text) and judge them again.

    - An id that breaks a rule becomes the one that ``ids`` (see :func:`only_ids`) has for the email.
    - Without a product name or price, the product is taken from its row in the catalog.
    - A missing field that may be null becomes null, and a number becomes text where text is due.

    Adds ``mended`` (the record after these repairs, JSON text), ``violations`` (what is still wrong),
    and ``fixed_fields`` and ``open_fields``: fields that broke a rule before and now don't, or still do.
    Elements that are no objects stay as they are.
    """
    items = held.select("file_id", "position", "record", F.try_parse_json("record").alias("item"))
    judged = with_violations(items.withColumn("rec", object_fields(F.col("item"), CONTRACT_FIELDS)))
    judged = judged.withColumnRenamed("violations", "before").withColumns({
        "email": record_email(), "product": F.lower(F.trim(string_value(field("product_id"))))})
    judged = judged.join(ids, "email", "left").join(_only_products(catalog), "product", "left")

    def absent(name: str) -> Column:
        return field(name).isNull() | is_json_null(field(name))

    null = F.parse_json(F.lit("null"))
    rec = as_object(F.col("item"))
    as_text = F.transform_values(rec, lambda key, value: F.when(
        key.isin(TEXT_FIELDS) & is_json_number(value), F.to_json(value).cast("variant")).otherwise(value))
    missing = F.array_except(F.array(*[F.lit(name) for name in sorted(NULLABLE_FIELDS)]), F.map_keys(rec))
    nulls = F.map_from_arrays(missing, F.transform(missing, lambda _: null))
    known_id = F.when(F.exists("before", lambda v: v["field"] == "id") & F.col("only_id").isNotNull(),
                      F.create_map(F.lit("id"), F.col("only_id").cast("variant")))
    columns = ["product_id", "product_name", "unit_price"]
    product = F.create_map(*[part for name in columns for part in (F.lit(name), F.col("row")[name].cast("variant"))])
    known_product = F.when((absent("product_name") | absent("unit_price")) & F.col("row").isNotNull(), product)

    # Each step is a column of its own, so that it is worked out once for a record and not for every key.
    own = ["file_id", "position", "record", "before"]
    none = F.create_map().cast("map<string,variant>")
    values = F.map_concat(nulls, F.coalesce(known_id, none), F.coalesce(known_product, none))
    steps = judged.select(*own, as_text.alias("rec"), values.alias("values"), F.map_keys(values).alias("changed"))
    kept = F.map_filter("rec", lambda key, _: ~F.array_contains("changed", key))
    mended = steps.select(*own, F.to_json(F.map_concat(kept, "values")).alias("mended"))
    after = with_violations(mended.withColumn("rec", object_fields(F.parse_json("mended"), CONTRACT_FIELDS)))

    def fields(violations: str) -> Column:
        return F.array_compact(F.transform(violations, lambda v: v["field"]))

    return after.select(
        "file_id", "position", "record", "mended", "violations",
        F.array_sort(F.array_except(fields("before"), fields("violations"))).alias("fixed_fields"),
        F.array_sort(F.array_intersect(fields("before"), fields("violations"))).alias("open_fields"))
