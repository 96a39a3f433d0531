"""Random strings beside known secrets, and texts with very many matches.

All keys and passwords are made up for these tests.
"""

import random
import string
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from cartwheel.llm import secret_scan, spans


@pytest.mark.parametrize("count", [0, 1, 99, 100, 101, 10_001, 20_300])
def test_running_totals(spark, count):
    numbers = F.filter(F.transform(F.sequence(F.lit(0), F.lit(count)), lambda i: i % 7), lambda _, i: i > 0)
    got = spark.range(1).select(spans.running_totals(numbers)).first()[0]
    assert got == list(accumulate(i % 7 for i in range(1, count + 1)))


def test_spans_that_overlap_known_ones_are_left_out(spark):
    chance = random.Random(3)
    rows = []
    for i in range(300):
        ends = sorted(chance.sample(range(60), 2 * chance.randrange(8)))
        known = [(a, b) for a, b in zip(ends[::2], ends[1::2])]
        start = chance.randrange(58)
        rows.append((i, [(start, start + chance.randrange(1, 20))], known))
    span = "array<struct<start:int,end:int>>"
    df = spark.createDataFrame(rows, f"id long, found {span}, known {span}")
    got = {r.id: len(r.kept) for r in df.select("id", secret_scan.without_overlaps(F.col("found"), F.col("known")).alias("kept")).collect()}
    assert got == {i: int(all(b <= start or end <= a for a, b in known)) for i, [(start, end)], known in rows}


def test_short_random_keys_are_found_and_plain_numbers_are_not(spark):
    chance = random.Random(4)
    key = lambda size: "".join(chance.choices(string.ascii_letters + string.digits, k=size))
    prose = "the responsibilities of internationalization and straightforward administration remain"
    rows = [(i, f"{prose} token={key(24)}") for i in range(200)]
    rows += [(1000 + i, f"use {key(16)} here") for i in range(50)] + [(2000, "card 4111111111111111 " + prose), (2001, prose)]
    found = secret_scan.secrets_report(spark.createDataFrame(rows, "doc_id long, text string"))
    counts = {r.doc_id: r.n_random for r in found.collect()}
    assert sum(counts[1000 + i] == 1 for i in range(50)) >= 48
    assert sum(n for i, n in counts.items() if not 1000 <= i < 1050) == 0


def test_many_matches_in_one_text(spark):
    text = " ".join(f"token=abcdef{i}" for i in range(60_000))
    got = secret_scan.secrets_report(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert got.n_assign == 60_000 and got.spans.endswith(f":{len(text)}")
