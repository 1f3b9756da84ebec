"""Crew-list payloads: a count and a people list with a fallback, then one line per person.

A payload is usable when its status is 200 and its body is a JSON object
with a whole ``number`` and an array ``people``.  Otherwise the caller's
default count and list apply.  ``number`` is kept even when it disagrees
with the list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.variants import as_object, raw_text, whole_number_as_long

# Default crew list used when the feed is unusable: (craft, name), in listing order.
DEFAULT_PEOPLE = [
    ("ISS", "Oleg Kononenko"),
    ("ISS", "Nikolai Chub"),
    ("ISS", "Tracy Caldwell Dyson"),
    ("ISS", "Matthew Dominick"),
    ("ISS", "Michael Barratt"),
    ("ISS", "Jeanette Epps"),
    ("ISS", "Alexander Grebenkin"),
    ("ISS", "Butch Wilmore"),
    ("ISS", "Sunita Williams"),
    ("Tiangong", "Li Guangsu"),
    ("Tiangong", "Li Cong"),
    ("Tiangong", "Ye Guangfu"),
]
DEFAULT_NUMBER = 12
GREETING = "Hello! :)"
LINE_FORMAT = "%s is currently in space flying on the %s! %s"


def _people_literal(people: Sequence[tuple[str, str]]) -> Column:
    return F.array(*[F.struct(F.lit(craft).alias("craft"), F.lit(name).alias("name"))
                     for craft, name in people]).cast("array<struct<craft:string,name:string>>")


def read_payloads(payloads: DataFrame) -> DataFrame:
    """Add ``usable``, ``body_number`` and ``body_people`` (array of craft/name texts)."""
    doc = F.try_parse_json("body")
    obj = as_object(doc)
    number = whole_number_as_long(obj.getItem("number"))
    people = F.try_variant_get(obj.getItem("people"), "$", "array<variant>")
    as_person = lambda e: F.struct(raw_text(as_object(e).getItem("craft")).alias("craft"),
                                   raw_text(as_object(e).getItem("name")).alias("name"))
    out = payloads.withColumns({"_number": number, "_people": people})
    usable = (F.col("http_status") == 200) & F.col("_number").isNotNull() & F.col("_people").isNotNull()
    return out.select("*", usable.alias("usable"),
                      F.transform("_people", as_person).alias("body_people")) \
        .withColumnRenamed("_number", "body_number").drop("_people")


def with_fallback(payloads: DataFrame, default_number: int = DEFAULT_NUMBER,
                  default_people: Sequence[tuple[str, str]] = tuple(DEFAULT_PEOPLE)) -> DataFrame:
    """Per payload: used_default, number and people (the body's or the defaults)."""
    read = read_payloads(payloads)
    used_default = ~F.col("usable")
    return read.select(
        "payload_id", used_default.alias("used_default"),
        F.when(used_default, F.lit(default_number).cast("bigint"))
        .otherwise(F.col("body_number")).alias("number"),
        F.when(used_default, _people_literal(default_people))
        .otherwise(F.col("body_people")).alias("people"))


def greeting_line(name: Column, craft: Column, greeting: str = GREETING) -> Column:
    return F.format_string(LINE_FORMAT, F.coalesce(name, F.lit("None")),
                           F.coalesce(craft, F.lit("None")), F.lit(greeting))


def fan_out(people: DataFrame, greeting: str = GREETING) -> DataFrame:
    """One greeting line per listed person, with its 0-based position."""
    rows = people.select("*", F.posexplode("people").alias("position", "person")).drop("people")
    return rows.select("*", F.col("person.name").alias("name"), F.col("person.craft").alias("craft"),
                       greeting_line(F.col("person.name"), F.col("person.craft"), greeting)
                       .alias("line")).drop("person")
