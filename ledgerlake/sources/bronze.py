"""Bronze envelopes: landed JSON files of hourly sales batches.

A bronze file is one JSON document ``{"sales_data": [record, ...]}`` stored
under its run hour.  The table form used here has one row per landed file
(``file_id, source, path, written_at, body``).  A file row may be listed more
than once (identical copies share ``file_id``), and a path may be written
again later; the latest write of a path is the live one.

Records stay untyped (``VARIANT``) until validation and the silver build
decide what to make of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.contract import CONTRACT_FIELDS
from ledgerlake.functions.variants import as_object, object_fields

ENVELOPE_KEY = "sales_data"
DAY = ["year", "month", "day"]


def path_number(path: Column | str, part: str) -> Column:
    """The unpadded number after ``<part>=`` in a bronze path, as an int."""
    col = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(col, rf"(?:^|/){part}=(\d+)", 1).try_cast("int")


def with_path_parts(df: DataFrame, path: str = "path", hour: bool = True) -> DataFrame:
    parts = ["year", "month", "day"] + (["hour"] if hour else [])
    return df.withColumns({p: path_number(path, p) for p in parts})


def current_files(envelopes: DataFrame) -> DataFrame:
    """Live files: one row per path, the latest ``written_at`` (ties: larger ``file_id``).

    Copies of a file row collapse in the same step.  The rank-one filter is
    planned as a window group limit, so each map task forwards at most one
    row per path to the shuffle even when a path or a copied row is hot.
    """
    order = Window.partitionBy("path").orderBy(F.col("written_at").desc(), F.col("file_id").desc())
    return (envelopes.withColumn("_live_rank", F.row_number().over(order))
            .where(F.col("_live_rank") == 1).drop("_live_rank"))


def replaced_rows(rows: DataFrame, position: Sequence[str]) -> DataFrame:
    """Positions of the rows that are not live: earlier writes of a path, and all but one copy of a row.

    ``position`` names the columns that tell rows apart.  File bodies are not read.
    """
    order = Window.partitionBy("path").orderBy(F.col("written_at").desc(), F.col("file_id").desc(), *position)
    narrow = rows.select("path", "written_at", "file_id", *position)
    return narrow.withColumn("_live_rank", F.row_number().over(order)).where("_live_rank > 1").select(*position)


def distinct_files(envelopes: DataFrame) -> DataFrame:
    """Every landed file once, including files a later write replaced."""
    order = Window.partitionBy("file_id").orderBy(F.col("written_at").desc())
    return (envelopes.withColumn("_copy_rank", F.row_number().over(order))
            .where(F.col("_copy_rank") == 1).drop("_copy_rank"))


def numbers_as_text(body: Column, keys: Sequence[str], mark: str = "") -> Column:
    """Turn JSON numbers under the given keys into JSON strings of the same characters, after ``mark``.

    Parsing keeps the value of a number but not how it was written (``25.50``).  Inside a JSON
    string a quote is escaped, so the pattern never matches there.  It starts at the quote that ends
    a key and looks back at the key only where a number follows, as few values are numbers.
    """
    key = rf'"(?=\s*+:\s*+[-\d])(?<=(?<!\\)"(?:{"|".join(keys)})")(\s*+:\s*+)'
    number = r"(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)(?=\s*[,}])"
    return F.regexp_replace(body, key + number, f'"$1"{mark}$2"')


def _items(doc: Column) -> Column:
    return F.try_variant_get(doc, f"$.{ENVELOPE_KEY}", "array<variant>")


def parse_envelopes(files: DataFrame, body: str = "body") -> DataFrame:
    """Parse each body once: ``doc`` (variant), ``items`` (the record array) and ``status``.

    ``status`` is ``unparsable`` (not JSON), ``no_list`` (no ``sales_data``
    array), ``empty`` (an empty array) or NULL when the file holds records.
    """
    doc = F.try_parse_json(F.col(body))
    parsed = files.withColumn("doc", doc).drop(body)
    parsed = parsed.withColumn("items", _items(F.col("doc")))
    status = (F.when(F.col("doc").isNull(), F.lit("unparsable"))
              .when(F.col("items").isNull(), F.lit("no_list"))
              .when(F.size("items") == 0, F.lit("empty")))
    return parsed.withColumn("status", status).drop("doc")


def envelope_records(files: DataFrame, outer: bool = False, body: str = "body",
                     as_text: Sequence[str] = (), nested: bool = False, fields: Sequence[str] = ()) -> DataFrame:
    """One row per element of each file's record array, with 0-based ``position``.

    ``item`` is the element as a variant and ``rec`` the element as
    ``map<string, variant>`` when it is a JSON object (NULL otherwise).  With
    ``outer`` a file without records keeps one row with NULL position.  Numbers
    under the keys ``as_text`` are read as strings of the same characters; with ``nested`` those inside
    objects and arrays stay numbers, which takes a second look at the body.  If ``fields`` names the
    keys that are needed, ``rec`` is a struct of them instead of a map, which is much faster to read.

    The explode is always an outer one, as Spark would run the whole parsing a second time to
    leave out files without records before an inner one.  Elements are made objects ahead of it
    for the same reason: a filter on ``rec`` then reads a value that is there.
    """
    if nested:
        files = files.withColumn("_unchanged", _items(F.try_parse_json(body)))
    if as_text:
        files = files.withColumn(body, numbers_as_text(F.col(body), as_text))
    parsed = parse_envelopes(files, body)
    if fields:
        keep = [c for c in parsed.columns if c != "items"]
        items = parsed.select(*keep, F.posexplode_outer("items").alias("position", "item"))
        records = items.withColumn("rec", object_fields(F.col("item"), fields))
        return records if outer else records.where(F.col("position").isNotNull())

    def element(item: Column, place: Column) -> Column:
        rec = as_object(item)
        if nested:
            rec = F.transform_values(rec, lambda key, value: F.when(
                F.schema_of_variant(value).rlike("^(OBJECT|ARRAY)"), as_object(F.get("_unchanged", place))[key]).otherwise(value))
        return F.struct(item.alias("item"), rec.alias("rec"))

    elements = F.transform("items", element)
    keep = [c for c in parsed.columns if c not in ("items", "_unchanged")]
    exploded = parsed.select(*keep, F.posexplode_outer(elements).alias("position", "_element"))
    records = exploded.select(*keep, "position", "_element.item", "_element.rec")
    return records if outer else records.where(F.col("position").isNotNull())


def live_records(envelopes: DataFrame, outer: bool = False) -> DataFrame:
    """Records of the live files of an envelope table."""
    return envelope_records(current_files(envelopes), outer=outer)


def field(name: str, rec: str = "rec") -> Column:
    """The variant value of key ``name`` of a record map (NULL when the key is absent)."""
    return F.col(rec).getItem(name)


def write_envelopes(envelopes: DataFrame, root: str, partition_cols: list[str]) -> None:
    """Write one single-line JSON envelope per row of ``(body, *partition_cols)``.

    Partitions present in the input replace earlier ones (dynamic overwrite);
    others stay.  Each partition holds the one envelope of its hour.
    """
    (envelopes.select("body", *partition_cols)
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols)
     .text(root))


def read_envelope_files(spark: SparkSession, root: str,
                        partitions: str = "source string, year int, month int, day int, hour int") -> DataFrame:
    """Read envelopes written by :func:`write_envelopes`, as ``body`` and the columns that name their folders.

    A root that no envelope was written to has no such folders, and gives no rows.
    """
    schema = f"body string, {partitions}"
    if spark.read.text(root).columns == ["value"]:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).text(root)


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Envelopes landed by hour, as ``file_id, path, body``; the hour is the id."""
    files = read_envelope_files(spark, root, "year int, month int, day int, hour int")
    path = F.format_string(f"{ENVELOPE_KEY}/year=%d/month=%d/day=%d/hour=%d.json", *DAY, "hour")
    hour = F.col("year") * 1_000_000 + F.col("month") * 10_000 + F.col("day") * 100 + F.col("hour")
    return files.select(hour.cast("bigint").alias("file_id"), path.alias("path"), "body")


def mask_secrets(items: Column, secrets: Sequence[str]) -> Column:
    """JSON text of an envelope whose object records have ``***`` for every non-null secret."""
    def masked(item: Column) -> Column:
        values = F.transform_values(as_object(item), lambda key, value: F.when(
            key.isin(*secrets) & ~F.is_variant_null(value), F.lit("***").cast("variant")).otherwise(value))
        return F.coalesce(F.to_json(values), F.to_json(item))
    records = F.array_join(F.transform(items, masked), ", ")
    return F.concat(F.lit(f'{{"{ENVELOPE_KEY}": ['), F.coalesce(records, F.lit("")), F.lit("]}"))


def without_records(body: Column, positions: Column) -> Column:
    """The envelope without the records at the given positions; the others keep their order and values.

    Numbers of contract fields keep their characters too: while the body is parsed they are strings
    that start with a character for private use.  An envelope that holds no records, or is no JSON,
    becomes an empty one.  NULL positions leave an envelope with records as it is.
    """
    mark = "\ue000"
    items = _items(F.try_parse_json(numbers_as_text(body, CONTRACT_FIELDS, mark)))
    kept = F.filter(items, lambda item, place: ~F.array_contains(positions, place))
    records = F.regexp_replace(F.array_join(F.transform(kept, lambda item: F.to_json(item)), ", "), f'"{mark}([^"]*+)"', "$1")
    rebuilt = F.concat(F.lit(f'{{"{ENVELOPE_KEY}": ['), F.coalesce(records, F.lit("")), F.lit("]}"))
    has_records = F.size(_items(F.try_parse_json(body))) > 0
    return (F.when(positions.isNotNull(), rebuilt).when(has_records, body)
            .otherwise(F.lit(f'{{"{ENVELOPE_KEY}": []}}')))


def envelope_body(items: Column) -> Column:
    """Serialise an array of variants as a bronze envelope."""
    return F.to_json(F.struct(items.alias(ENVELOPE_KEY)))
