"""Text operators on awkward input: plain patterns as reference, long texts, odd columns, empty tables.

All texts are made up for these tests, credentials and personal data included.
"""

import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwheel.llm import decontaminate, embedding_dedup, passages, pii, quality, secret_scan, simhash, token_counts
from cartwheel.llm.vocabulary import default_rank_file

CLASHES = ("row", "key", "known", "random", "_row", "_known", "_random", "_text_key", "spans", "terms", "open", "places", "a")


def listed(found):
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))


def plain_secrets(text):
    found = []
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    for rank, (kind, pattern, least, group) in enumerate([("assign", assign, 6, 2), ("access", re.compile("AKIA[A-Z0-9]+"), 20, 0), ("hex", re.compile("[0-9a-f]+"), 24, 0)]):
        found += [(m.start(), rank, kind, m.end()) for m in pattern.finditer(text) if len(m[group]) >= least]
    return listed(found)


def luhn(digits):
    total = 0
    for place, digit in enumerate(map(int, reversed(digits))):
        total += digit if place % 2 == 0 else sum(divmod(2 * digit, 10))
    return total % 10 == 0


def plain_identifiers(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and luhn(digits(s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    ]
    return listed((m.start(), r, kind, m.end()) for r, (kind, p, ok) in enumerate(rules) for m in re.finditer(p, text) if ok(m[0]))


def mixed(chance, pieces, count):
    return ["".join(chance.choice(pieces) for _ in range(chance.randrange(1, 14))) for _ in range(count)]


def test_known_secrets_match_plain_patterns(spark):
    pieces = ["token", "API_KEY", "apikey", "secret", "passwd", "=", ":", " ", '"', "'", "abcdef", "x.y", "AKIA", "A1B2C3D4E5F6G7H8", "0f" * 12, "é", "\n"]
    rows = list(enumerate(mixed(random.Random(1), pieces, 1500)))
    df = spark.createDataFrame(rows, "doc_id long, text string").select("doc_id", secret_scan.by_start(
        F.transform(secret_scan.known_secrets(F.col("text")), lambda s: F.struct(s["start"], s["kind"], s["end"])).cast(secret_scan.SPANS), secret_scan.KINDS
    ).alias("found"))
    got = {r.doc_id: ",".join(f"{s.kind}:{s.start}:{s.end}" for s in r.found) for r in df.collect()}
    assert got == {i: plain_secrets(text) for i, text in rows}


def test_identifiers_match_plain_patterns():
    pieces = ["a@b", "@", ".", "c.d", "1.2.3.4", "256", "12", ".", "4111 1111-1111 1111", "5500000000000004", "+", "(", " ", "-", "0", "555", "é"]
    chance = random.Random(2)
    texts = mixed(chance, pieces, 6000) + ["pay 4111 1111-1111 1111 now"]
    for text in texts:
        assert listed((s, pii.KINDS.index(k), k, e) for s, k, e in pii.identifiers(text)) == plain_identifiers(text)
    assert pii.identifiers(texts[-1]) == [(4, "card", 23)]


def test_a_million_digits_take_seconds():
    begun = time.time()
    assert pii.identifiers("1." + "2" * 1_000_000 + " 1.2.3.4 ") == [(1_000_003, "ip", 1_000_010)]
    assert time.time() - begun < 10


def test_short_benchmark_items_and_short_names(spark):
    docs = spark.createDataFrame([(1, "so name the capital of peru? now"), (2, "name the capital")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "Name the capital of Peru?")], "item_id long, text string")
    assert [(r.doc_id, r.start, r.end) for r in decontaminate.find_leaks(docs, items).collect()] == [(1, 3, 28)]
    words = "paper stone green light river letter".split()
    chance = random.Random(5)
    rows = [(i, " ".join(chance.choice(words) for _ in range(20))) for i in range(200)]
    rows += [(300 + i, f"{chance.choice(words)} fox is kim@mail.example.org") for i in range(4)]
    clean = {r.doc_id: r.text for r in pii.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all("fox" not in clean[300 + i] for i in range(4))


@pytest.mark.parametrize("size", [2, 8, 64, 300])
def test_recall_of_links_at_the_least_cosine(spark, size):
    chance = np.random.default_rng(size)
    one = chance.standard_normal((400, size))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    aside = chance.standard_normal(one.shape)
    aside -= (aside * one).sum(axis=1, keepdims=True) * one
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    vectors = np.concatenate((one, 0.9501 * one + np.sqrt(1 - 0.9501**2) * aside))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    links = (vectors @ vectors.T >= 0.95).sum() - len(vectors)
    got = embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert 0.98 * links <= got.agg(F.sum("n_links")).first()[0] <= links


def test_columns_with_clashing_names_and_empty_tables(spark):
    text = "Falconer writes as kim@mail.example.org with token=abcdefgh and more words"
    docs = spark.createDataFrame([(1, text, "en"), (None, None, None)], "doc_id long, text string, lang string")
    docs = docs.withColumns({name: F.lit(f"own {name}") for name in CLASHES})
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([(1, "a passage that none of the texts has")], "item_id long, text string")
    runs = {
        "secrets": lambda df: secret_scan.find_secrets(df),
        "personal data": lambda df: pii.sanitise(df),
        "benchmark": lambda df: decontaminate.drop_contaminated(df, items),
        "quality": lambda df: quality.drop_rejected(df, labels),
    }
    for name, run in runs.items():
        kept = run(docs)
        assert kept.select(*CLASHES).distinct().collect() == docs.select(*CLASHES).distinct().collect(), name
        assert kept.count() == 2 and run(docs.limit(0)).count() == 0, name
    for report in (pii.personal_data_report, secret_scan.secrets_report, passages.repeats_report, lambda df: simhash.near_copies(df, 4, 4)):
        assert report(docs.limit(0)).count() == 0
    assert token_counts.count_tokens(docs.limit(0), default_rank_file()).count() == 0
    assert decontaminate.find_leaks(docs.limit(0), items).count() == 0
