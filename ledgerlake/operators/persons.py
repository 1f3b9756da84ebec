"""Which records belong to one person, although their ids are broken, missing or changed.

Two records are linked when they hold the same valid id or the same valid email, and links chain.
Each id or email is one mark, so a record with both links two marks; groups are found among the
distinct pairs of marks, which are far fewer than the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.contract import email_ok, uuid_ok
from ledgerlake.functions.variants import string_value
from ledgerlake.sources.bronze import field


def linked_groups(links: DataFrame) -> DataFrame:
    """The lowest mark that each mark is linked to over any number of steps: mark, lowest.

    ``links`` has the columns ``mark`` and ``lowest``, in any order of the two; NULLs and links of
    a mark to itself say nothing.  Marks whose group has no lower one are left out.

    Every round hangs the higher neighbours of a mark below its lowest neighbour, then does the same
    with the lower ones, until each mark hangs directly below the lowest of its group.  The distance
    to that mark shrinks by a factor, so long chains take few rounds.  Rounds are written to the
    session's checkpoint folder.
    """
    links = links.select(F.greatest("mark", "lowest").alias("mark"), F.least("mark", "lowest").alias("lowest"))
    links = links.where("mark != lowest").distinct().checkpoint()
    while True:
        both = links.unionByName(links.select(F.col("lowest").alias("mark"), F.col("mark").alias("lowest")))
        least = both.groupBy("mark").agg(F.least("mark", F.min("lowest")).alias("new"))
        higher = both.where("lowest > mark").join(least, "mark").select(F.col("lowest").alias("mark"), F.col("new").alias("lowest"))
        higher = higher.distinct().checkpoint()
        least = higher.groupBy("mark").agg(F.min("lowest").alias("new"))
        lower = higher.join(least, "mark").where("lowest != new").select(F.col("lowest").alias("mark"), F.col("new").alias("lowest"))
        links = least.withColumnRenamed("new", "lowest").unionByName(lower).distinct().checkpoint()
        # Done when no mark hangs below two others, or below one that hangs itself.
        ends = links.select("mark", F.lit(1).alias("below")).unionByName(links.select(F.col("lowest").alias("mark"), F.lit(0).alias("below")))
        if ends.groupBy("mark").agg(F.sum("below").alias("n"), F.min("below").alias("top")).where("n > 1 OR n = 1 AND top = 0").isEmpty():
            return links


def record_marks(records: DataFrame) -> DataFrame:
    """The valid id and email of each object record: file_id, position, id, email.

    Ids lose case and hyphens, emails lose case.  A leading 1 or 2 sorts all ids before all emails.
    """
    uuid, email = string_value(field("id")), string_value(field("email"))
    return records.where("rec IS NOT NULL").select(
        "file_id", "position",
        F.when(uuid_ok(uuid), F.concat(F.lit("1"), F.lower(F.replace(uuid, F.lit("-"), F.lit(""))))).alias("id"),
        F.when(email_ok(email), F.concat(F.lit("2"), F.lower(email))).alias("email"))


def resolve_persons(records: DataFrame) -> DataFrame:
    """One row per object record: file_id, position, person_id, person_records, person_ids.

    ``person_id`` is the lowest valid id of the person's records, or the lowest valid email if they
    have no such id.  A record with neither is a person of its own and has NULL there.
    """
    marks = record_marks(records).withColumn("mark", F.coalesce("id", "email")).checkpoint()
    groups = linked_groups(marks.select(F.col("email").alias("mark"), F.col("id").alias("lowest")))
    named = marks.where("mark IS NOT NULL").join(groups, "mark", "left").withColumn("person", F.coalesce("lowest", "mark"))
    persons = named.groupBy("person").agg(F.count("*").alias("person_records"), F.countDistinct("id").alias("person_ids"))
    found = named.join(persons, "person").select(
        "file_id", "position", F.substring("person", 2, 2**31 - 1).alias("person_id"), "person_records", "person_ids")
    unnamed = marks.where("mark IS NULL").select(
        "file_id", "position", F.lit(None).cast("string").alias("person_id"),
        F.lit(1).cast("bigint").alias("person_records"), F.lit(0).cast("bigint").alias("person_ids"))
    return found.unionByName(unnamed)
