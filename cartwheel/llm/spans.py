"""Spans of text as columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Where a span starts and ends (exclusive), in code points, and what it holds.
SPANS = "array<struct<start:int,kind:string,end:int>>"

#: Numbers added up in one go by :func:`running_totals`.
PART = 100


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` and the functions in it read it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running_totals(numbers: Column, levels: int = 2) -> Column:
    """The sum of each integer and all before it.

    A growing array is copied at each step, so parts of ``PART`` numbers are
    added up on their own, and the totals of the parts likewise: time grows
    with the numbers, not with their square, up to ``PART ** (levels + 1)`` of them.
    """

    def add(done: Column, number: Column) -> Column:
        return F.concat(done, F.array(F.coalesce(F.get(done, F.size(done) - 1), F.lit(0)) + number))

    def within(part: Column) -> Column:
        return F.aggregate(part, F.array().cast("array<int>"), add)

    if levels == 0:
        return within(numbers)

    def joined(parts: Column, ends: Column) -> Column:
        before = lambda i: F.coalesce(F.get(ends, i - 1), F.lit(0))
        return F.flatten(F.transform(parts, lambda part, i: once(before(i), lambda b: F.transform(part, lambda n: n + b))))

    def cut(all_numbers: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(all_numbers), F.lit(1)), F.lit(PART))
        return F.transform(starts, lambda at: within(F.slice(all_numbers, at, F.lit(PART))))

    totals = lambda parts: running_totals(F.transform(parts, lambda part: F.get(part, F.size(part) - 1)), levels - 1)
    return once(once(numbers, cut), lambda parts: once(totals(parts), lambda ends: joined(parts, ends)))


def listed(spans: Column) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def by_start(spans: Column, kinds: tuple[str, ...]) -> Column:
    """The spans sorted by start, then by the place of their kind in ``kinds``, then by end."""
    ranked = F.transform(
        spans,
        lambda s: F.struct(s["start"], F.array_position(F.array(*map(F.lit, kinds)), s["kind"]), s["kind"], s["end"]),
    )
    named = "array<struct<start:int,rank:long,kind:string,end:int>>"
    return F.transform(F.array_sort(ranked.cast(named)), lambda s: F.struct(s["start"], s["kind"], s["end"])).cast(SPANS)
