"""Money arithmetic that is exact to the cent.

Order and line amounts arrive as doubles.  Summing doubles on a cluster gives
results that depend on partitioning, which can flip ties in rankings.  Every
money aggregate therefore works on whole cents held in a ``bigint``: the
amount is rounded half away from zero to two decimals (on its written decimal
value, so ``12.345`` becomes ``12.35``), multiplied by 100 and summed as an
integer.  Only the final value is turned back into a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Six decimals are enough for any amount as delivered; the cast reads the
# double's shortest decimal text, so rounding happens on the written value.
_EXACT = "decimal(18,6)"
_WIDE = "decimal(38,0)"


def round_cents(amount: Column) -> Column:
    """Round a double amount half away from zero to a ``decimal(10,2)``."""
    return F.round(amount.cast(_EXACT), 2).cast("decimal(10,2)")


def cents(amount: Column) -> Column:
    """Whole cents of an amount, rounded half away from zero; null stays null."""
    return (F.round(amount.cast(_EXACT), 2) * 100).cast("bigint")


def cents_to_usd(total_cents: Column) -> Column:
    """Turn a sum of cents back into dollars as a double."""
    return total_cents.cast("double") / F.lit(100.0)


def percent_of(part_cents: Column, whole_cents: Column) -> Column:
    """``100 * part / whole`` rounded half away from zero to 2 decimals, as a double.

    Worked in integer arithmetic on cents so the rounding is exact and the same
    on every engine: ``q = round_half_away(part * 10000 / whole)`` and the
    result is ``q / 100``.  Null when either side is null or the whole is zero.
    """
    num = part_cents.cast(_WIDE) * F.lit(10000).cast(_WIDE)
    den = whole_cents.cast(_WIDE)
    a = F.lit(2).cast(_WIDE) * F.abs(num) + F.abs(den)
    b = F.lit(2).cast(_WIDE) * F.abs(den)
    # a and b are non-negative integers, so (a - a mod b) / b is their exact
    # integral quotient, i.e. |num / den| rounded half away from zero.
    magnitude = ((a - F.pmod(a, b)) / b).cast("bigint")
    sign = F.when((num < 0) != (den < 0), F.lit(-1)).otherwise(F.lit(1))
    return F.when(den != 0, (sign * magnitude).cast("double") / F.lit(100.0))
