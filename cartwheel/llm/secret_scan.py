"""Secrets in text: known forms by pattern, other random strings by character Markov models.

Two first-order Markov models over ASCII characters are trained from labelled
strings: one from random strings, one from ordinary identifiers.  A long token
is a secret when the log-likelihood ratio of the two models speaks for the
random one.  All work is done with DataFrame functions.

Null and empty texts hold nothing; repeated rows are scanned alike.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.spans import SPANS, by_start, listed, once, running_totals

KINDS = ("assign", "access", "hex", "random")

VALUE = "[A-Za-z0-9+/_.=-]"
#: A named secret and its value, as group 1; values under six characters are dropped afterwards.
ASSIGN = rf"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?({VALUE}+)"""
ASSIGN_HINT = r"(?i:password|passwd|secret|token|api_?key)"
#: Runs are taken whole, so the least length can stand in the pattern.
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
#: What the Markov models judge.
TOKEN = "[A-Za-z0-9+/_=-]{12,}"
#: What they learn ordinary identifiers from: whole words, as letters within a random string would spoil the model.
IDENTIFIER = "(?<![A-Za-z0-9+/_=-])[A-Za-z_-]{10,}+(?![0-9+/=])"
CODES = 128


def occurrences(text: Column, pattern: str, group: int = 0) -> Column:
    """Every leftmost non-overlapping match: (start, end, value), value being the given group.

    The lengths of the matches and of the pieces between them give their places.
    """
    pieces = F.arrays_zip(
        F.split(text, pattern).alias("before"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )

    def placed(pairs: Column, ends: Column) -> Column:
        def span(pair: Column, i: Column) -> Column:
            end = F.get(ends, i)
            return F.struct((end - F.length(pair["whole"])).alias("start"), end.alias("end"), pair["value"].alias("value"))

        return F.transform(pairs, span)

    sizes = lambda pairs: F.transform(pairs, lambda p: F.length(p["before"]) + F.length(p["whole"]))
    # the piece after the last match has no match of its own
    matched = F.filter(pieces, lambda p: p["whole"].isNotNull())
    return once(matched, lambda pairs: once(running_totals(sizes(pairs)), lambda ends: placed(pairs, ends)))


def known_secrets(text: Column) -> Column:
    """Secrets of a known form as (start, end, value, kind)."""
    text = F.coalesce(text, F.lit(""))

    def of(kind: str, hint: str, pattern: str, group: int = 0) -> Column:
        found = F.transform(
            occurrences(text, pattern, group),
            lambda s: F.struct(s["start"], s["end"], s["value"], F.lit(kind).alias("kind")),
        )
        empty = F.array().cast("array<struct<start:int,end:int,value:string,kind:string>>")
        return F.when(text.rlike(hint), found).otherwise(empty)

    assigned = F.filter(of("assign", ASSIGN_HINT, ASSIGN, 1), lambda s: F.length(s["value"]) >= 6)
    return F.concat(assigned, of("access", ACCESS, ACCESS), of("hex", HEX, HEX))


def neighbours(value: Column) -> Column:
    """All pairs of neighbouring characters."""
    return F.regexp_extract_all(value, F.lit("(?=(..))"), F.lit(1))


def labelled_samples(docs: DataFrame) -> DataFrame:
    """(value, is_random): values of known secrets, and the long words of the texts."""
    text = F.coalesce("text", F.lit(""))
    secrets = docs.select(F.explode(known_secrets(text)).alias("s")).select(F.col("s.value"), F.lit(True).alias("is_random"))
    words = docs.select(F.explode(F.regexp_extract_all(text, F.lit(IDENTIFIER), F.lit(0))).alias("value"))
    return secrets.unionByName(words.withColumn("is_random", F.lit(False)))


def train_ratio(samples: DataFrame, smoothing: float = 10.0) -> list[float]:
    """Log-likelihood ratio of each pair of neighbouring characters, random over ordinary.

    The model holds one number per pair of ASCII codes, whatever the corpus size.
    """
    code = lambda value, at: F.ascii(F.substring(value, at, 1))
    pairs = (
        samples.where(F.length("value") > 1)
        .select("is_random", F.explode(neighbours(F.col("value"))).alias("pair"))
        .groupBy("is_random", "pair")
        .agg(F.count("*").alias("n"))
        .select("is_random", code("pair", 1).alias("first"), code("pair", 2).alias("second"), "n")
        .where((F.col("first") < CODES) & (F.col("second") < CODES))
        .collect()
    )
    counts = {kind: [[0.0] * CODES for _ in range(CODES)] for kind in (True, False)}
    for p in pairs:
        counts[p["is_random"]][p["first"]][p["second"]] += p["n"]
    alone = {kind: [sum(row[c] for row in counts[kind]) + 0.5 for c in range(CODES)] for kind in counts}

    def chance(kind: bool, first: int, second: int, total: float) -> float:
        single = alone[kind][second] / sum_of[kind]  # what few pairs can't tell, single characters do
        return log((counts[kind][first][second] + smoothing * single) / (total + smoothing))

    sum_of = {kind: sum(alone[kind]) for kind in alone}
    ratio = []
    for first in range(CODES):
        totals = {kind: sum(counts[kind][first]) for kind in counts}
        ratio += [chance(True, first, s, totals[True]) - chance(False, first, s, totals[False]) for s in range(CODES)]
    return ratio


def likelihood_ratio(value: Column, ratio: list[float]) -> Column:
    """Sum of the ratios of all neighbouring characters; above zero speaks for a random string."""
    table = F.split(F.lit(",".join(f"{r:.5f}" for r in ratio)), ",").cast("array<double>")
    place = lambda pair: F.ascii(pair) * CODES + F.ascii(pair.substr(2, 1))
    return F.aggregate(neighbours(value), F.lit(0.0), lambda total, pair: total + F.get(table, place(pair)))


def overlaps(span: Column, sorted_spans: Column) -> Column:
    """Whether ``span`` overlaps one of ``sorted_spans``, which are in order and apart from each other.

    Halving finds the last one that starts before the end of ``span``; no earlier one reaches further.
    """

    def halve(state: Column, _: Column) -> Column:
        middle = F.floor((state["low"] + state["high"]) / 2).cast("int")
        before = F.get(sorted_spans, middle)["start"] < span["end"]
        return F.struct(
            F.when(before, middle + 1).otherwise(state["low"]).alias("low"),
            F.when(before, state["high"]).otherwise(middle).alias("high"),
        )

    steps = F.sequence(F.lit(1), F.length(F.bin(F.size(sorted_spans))))
    whole = F.struct(F.lit(0).alias("low"), F.size(sorted_spans).alias("high"))
    last = F.aggregate(steps, whole, halve, lambda s: F.get(sorted_spans, s["low"] - 1))
    return F.coalesce(last["end"] > span["start"], F.lit(False))


def of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def without_overlaps(spans: Column, sorted_spans: Column) -> Column:
    """``spans`` but for those that overlap one of ``sorted_spans``."""
    return once(sorted_spans, lambda others: F.filter(spans, lambda s: ~overlaps(s, others)))


def find_secrets(docs: DataFrame, threshold: float = 10.0) -> DataFrame:
    """``docs`` with ``secret_spans``: known forms, and other tokens whose log ratio exceeds ``threshold``.

    Other columns stay, whatever their names; one called ``secret_spans`` is replaced.
    """
    ratio = train_ratio(labelled_samples(docs))
    text = F.coalesce("text", F.lit(""))
    # digits alone are order, phone or card numbers
    is_random = lambda s: s["value"].rlike("[A-Za-z]") & (likelihood_ratio(s["value"], ratio) > threshold)
    random = F.when(text.rlike(TOKEN), F.filter(occurrences(text, TOKEN), is_random)).otherwise(
        F.array().cast("array<struct<start:int,end:int,value:string>>")
    )
    found = docs.select(F.struct("*").alias("row"), known_secrets(text).alias("_known"), random.alias("_random"))
    apart = F.col("_random")
    for kind in KINDS[:-1]:
        apart = without_overlaps(apart, of_kind(F.col("_known"), kind))
    spans = F.concat(
        F.transform("_known", lambda s: F.struct(s["start"], s["kind"], s["end"])),
        F.transform(apart, lambda s: F.struct(s["start"], F.lit("random").alias("kind"), s["end"])),
    )
    kept = [F.col("row").getField(c).alias(c) for c in docs.columns if c != "secret_spans"]
    return found.select("row", by_start(spans.cast(SPANS), KINDS).alias("found")).select(*kept, F.col("found").alias("secret_spans"))


def secrets_report(docs: DataFrame) -> DataFrame:
    """Per document: known secrets by kind, a digest of their places, and all spans as text."""
    found = find_secrets(docs.select("doc_id", "text"))
    spans = F.col("secret_spans")
    of = lambda kind: F.size(of_kind(spans, kind)).cast("long")
    return found.select(
        "doc_id",
        *(of(kind).alias(f"n_{kind}") for kind in KINDS[:-1]),
        F.sha2(listed(F.filter(spans, lambda s: s["kind"] != "random")).cast("binary"), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
        of("random").alias("n_random"),
    )
