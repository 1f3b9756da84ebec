"""Hash keys of the star schema.

Both keys hash the concatenation of their parts with no separator, where a
NULL part counts as empty text.  That is on purpose and kept for
compatibility with stored tables: ``("ab", "c")`` and ``("a", "bc")`` share a
location key, and 11 January and 1 November share a date key
(``2024111``).  Joins on ``date_id`` must therefore always include the day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Parts of the location key, in hashing order.
LOCATION_PARTS = ("address", "street_address", "postal_code", "city", "state", "country")


def location_key(*parts: Column | str) -> Column:
    cols = parts or LOCATION_PARTS
    return F.md5(F.concat_ws("", *[F.col(p) if isinstance(p, str) else p for p in cols]))


def date_key(year: Column | str = "year", month: Column | str = "month",
             day: Column | str = "day") -> Column:
    cols = [F.col(c) if isinstance(c, str) else c for c in (year, month, day)]
    return F.md5(F.concat_ws("", *[c.cast("string") for c in cols]))
