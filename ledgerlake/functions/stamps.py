"""Text stamps and dates of events.

Landing stamps each record with its ingestion time as text in the form
``yyyy-mm-dd HH:MM:SS.ffffff``, leaving out the dot and fraction when the
microseconds are zero.  Readers accept both forms.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_TS_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
DATE_SHAPE = r"^\d{4}-\d{2}-\d{2}\z"


def event_stamp(ts: Column) -> Column:
    """Render a timestamp as landing does: six fraction digits, none when zero.

    The text of a zone-less timestamp has no trailing zeros and knows no daylight saving.
    """
    text = ts.cast("timestamp_ntz").cast("string")
    return F.when(F.length(text) <= 19, text).otherwise(F.rpad(text, 26, "0"))


def calendar_date(text: Column) -> Column:
    """``YYYY-MM-DD`` naming a real Gregorian date (year 1 or later) as a date, else NULL."""
    return F.when(text.rlike(DATE_SHAPE) & (F.substring(text, 1, 4) != F.lit("0000")),
                  F.try_to_date(text, "yyyy-MM-dd"))


def event_date(text: Column) -> Column:
    """Calendar date of an event stamp ``yyyy-mm-dd HH:MM:SS[.f{1,6}]``, else NULL. No zone shift."""
    head = F.substring(text, 1, 19)
    valid = (text.rlike(EVENT_TS_SHAPE)
             & (F.substring(text, 1, 4) != F.lit("0000"))
             & F.try_to_timestamp(head, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull())
    return F.when(valid, F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))


def event_moment(text: Column) -> Column:
    """Full time of an event stamp, with its fraction and without a zone; NULL where it names no real time."""
    return F.when(event_date(text).isNotNull(), text.try_cast("timestamp_ntz"))
