"""Expressions over whole rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_digest(df: DataFrame) -> Column:
    """16 bytes that are equal for two rows of ``df`` exactly if all of their columns are.

    Nulls equal each other, and so do 0.0 and -0.0, as in ``dropDuplicates``.  For
    columns of numbers, text, dates, times and booleans.
    """
    parts = []
    for name, kind in df.dtypes:
        value = F.col(f"`{name}`")
        text = (value + 0.0 if kind in ("double", "float") else value).cast("string")
        # the length keeps neighbouring values apart, and null apart from any text
        parts.append(F.coalesce(F.concat(F.length(text), F.lit(":"), text), F.lit("-")))
    return F.unhex(F.md5(F.concat(*parts)))
