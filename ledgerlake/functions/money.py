"""Sums of amounts that do not depend on the order of rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_total(amount: str | Column) -> Column:
    """Sum of a double column, added up as exact decimals; NULL if all values are NULL.

    Doubles that do not fit the decimal type, from 10**17 on, are added up on their own.
    """
    amount = F.col(amount) if isinstance(amount, str) else amount
    exact = amount.try_cast("decimal(27,10)")
    fitting = F.sum(exact).cast("double")
    others = F.sum(F.when(exact.isNull(), amount))
    return F.when(others.isNull(), fitting).otherwise(F.coalesce(fitting, F.lit(0.0)) + others)
