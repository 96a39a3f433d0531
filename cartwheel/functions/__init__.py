"""Column expressions shared by the operators.

Every helper returns a ``pyspark.sql.Column`` built only from Spark's
built-in functions, so it stays inside whole-stage code generation.
"""

from cartwheel.functions.money import cents, cents_to_usd, percent_of, round_cents
from cartwheel.functions.rows import row_digest
from cartwheel.functions.text import strip_whitespace, trim_spaces
from cartwheel.functions.times import (
    ISO_TIMESTAMP_PATTERN,
    formatted_timestamp,
    lenient_timestamp,
    month_start,
    strict_date,
    strict_timestamp,
    zoneless,
)

__all__ = [
    "ISO_TIMESTAMP_PATTERN",
    "cents",
    "cents_to_usd",
    "formatted_timestamp",
    "lenient_timestamp",
    "month_start",
    "percent_of",
    "round_cents",
    "row_digest",
    "strict_date",
    "strict_timestamp",
    "strip_whitespace",
    "trim_spaces",
    "zoneless",
]
