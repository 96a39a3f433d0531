"""Parsing of times that arrive as text.

Order and event times are delivered as text.  Two parsers share one grammar:
``YYYY-MM-DD``, optionally followed by ``T`` or one space and ``HH:MM``,
``HH:MM:SS`` or ``HH:MM:SS`` with up to six fractional digits.

* :func:`lenient_timestamp` (cleaning) turns anything else into null and keeps
  the row.
* :func:`strict_timestamp` (staging) makes the whole query fail on any other
  non-null text, as a strict ``CAST`` in a warehouse would.

Spark's own string-to-timestamp cast accepts more (``'2024'`` or
``'2024-2-3'``), so the grammar is checked with a regular expression first.
Results are ``timestamp_ntz``: no time zone is ever applied.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted timestamp text: date, then optionally 'T' or a space and a time.
ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?\z"
# Accepted date text for strict date casts.
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"

# Parts of a declared time format, largest first.
PARTS = ["yyyy", "MM", "dd", "HH", "mm", "ss"]


def lenient_timestamp(text: Column) -> Column:
    """Parse ISO text to ``timestamp_ntz``; any other text becomes null."""
    return F.when(text.rlike(ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def formatted_timestamp(text: Column, form: str) -> Column:
    """Parse text written in ``form``, such as ``MM/dd/yyyy HH:mm``; any other text becomes null.

    Every part (yyyy, MM, dd, HH, mm, ss) has all its digits.  A missing time is midnight.
    """
    pieces = re.split("(yyyy|MM|dd|HH|mm|ss)", form)
    parts = pieces[1::2]
    pattern = "".join(rf"(\d{{{len(p)}}})" if i % 2 else re.escape(p) for i, p in enumerate(pieces))
    pattern = rf"^{pattern}\z"
    digits = [F.regexp_extract(text, pattern, parts.index(p) + 1) if p in parts else F.lit("00") for p in PARTS]
    iso = F.concat(F.concat_ws("-", *digits[:3]), F.lit(" "), F.concat_ws(":", *digits[3:]))
    return F.when(text.rlike(pattern), iso.try_cast("timestamp_ntz"))


def strict_timestamp(text: Column, what: str = "timestamp") -> Column:
    """Parse ISO text to ``timestamp_ntz``; other non-null text fails the query."""
    return _parsed_or_error(text, lenient_timestamp(text), f"cannot cast {what} text to timestamp: ")


def strict_date(text: Column, what: str = "date") -> Column:
    """Parse ``YYYY-MM-DD`` text to a date; other non-null text fails the query."""
    parsed = F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))
    return _parsed_or_error(text, parsed, f"cannot cast {what} text to date: ")


def _parsed_or_error(text: Column, parsed: Column, message: str) -> Column:
    # also catches dates that the calendar lacks, whatever the session's ANSI mode
    return F.when(text.isNotNull() & parsed.isNull(), F.raise_error(F.concat(F.lit(message), text))).otherwise(parsed)


def zoneless(moment: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal; unlike ``F.lit`` it never passes through the session's time zone."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def month_start(ts: Column) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(F.to_date(ts), "month")
