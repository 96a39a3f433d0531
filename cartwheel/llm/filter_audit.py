"""How the filters of a corpus interact: what each removes in every order they could run in.

A set of filters that have run is a state, and running one more is an edge to
a larger set, so every order is a path from the empty set to the full one.
Documents are counted once per combination of filters that they fail.  From
these counts follows what each edge removes.  The number of orders that reach
an edge's start, times the number that lead on from its end, weighs the edge
in the filter's total over all orders (its Shapley value times the number of
orders).  The steps of a single order are read from the same edges.

Null and empty texts are documents without words.  Repeated rows count each.
An empty table gives no rows.  Documents with no or an unknown id have no labels;
those without an id are no copies of others.  Columns of the input that are not named here
are ignored.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.stored import stored

#: More filters than this have too many orders to list.
MOST_FILTERS = 8
EDGES = "array<struct<before:int,runs:int,orders:bigint>>"
WHITE = r"[\x20\x09-\x0D]+"


def lattice_edges(n_filters: int) -> list[tuple[int, int, int]]:
    """(filters that ran before, filter that runs, orders that take this step); filters are bits."""
    bits, full = [1 << i for i in range(n_filters)], (1 << n_filters) - 1
    reaching, leaving = {0: 1}, {full: 1}
    for state in range(1, full + 1):
        reaching[state] = sum(reaching[state ^ bit] for bit in bits if state & bit)
    for state in range(full - 1, -1, -1):
        leaving[state] = sum(leaving[state | bit] for bit in bits if not state & bit)
    return [
        (state, bit, reaching[state] * leaving[state | bit])
        for state in range(full)
        for bit in bits
        if not state & bit
    ]


def order_steps(filters: Sequence[str]) -> list[tuple[str, int, int, int]]:
    """(order, step, filters that ran before, filter that runs) for every order of ``filters``."""
    bit = {name: 1 << i for i, name in enumerate(filters)}
    return [
        ("".join(order), i + 1, sum(bit[name] for name in order[:i]), bit[order[i]])
        for order in permutations(filters)
        for i in range(len(order))
    ]


def audit_orders(flags: DataFrame, filters: Sequence[str], losses: Mapping[str, str], part: str = "part") -> DataFrame:
    """Per part, order of filters and step: the documents kept, removed and more.

    ``flags`` has one row per document, with a boolean column per filter that
    says whether the document fails it.  ``losses`` maps boolean columns to
    the columns that count how many such documents a step removes.
    """
    if len(filters) > MOST_FILTERS:
        raise ValueError(f"at most {MOST_FILTERS} filters can be audited in all orders")
    spark = flags.sparkSession
    failed = sum((F.coalesce(F.col(name).cast("int"), F.lit(0)) * (1 << i) for i, name in enumerate(filters)), F.lit(0))
    counts = flags.groupBy(F.col(part).alias("part"), failed.alias("failed")).agg(
        F.count("*").alias("n"), *(F.count_if(flag).alias(flag) for flag in losses)
    )
    edges = F.array(*(F.struct(*map(F.lit, edge)) for edge in lattice_edges(len(filters))))
    failed, before, runs = map(F.col, ("failed", "before", "runs"))
    fails, earlier = failed.bitwiseAND(runs) != 0, failed.bitwiseAND(before) != 0

    def total(condition: Column, what: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(what)).otherwise(0))

    steps_taken = (
        counts.select("*", F.inline(edges.cast(EDGES)))
        .groupBy("part", "before", "runs", "orders")
        .agg(
            total(~fails & ~earlier).alias("kept"),
            total(fails & ~earlier).alias("removed"),
            total(fails & earlier).alias("redundant"),
            total(failed == runs).alias("unique_fails"),
            *(total(fails & ~earlier, flag).alias(name) for flag, name in losses.items()),
        )
        .withColumn("shapley", F.sum(F.col("removed") * F.col("orders")).over(Window.partitionBy("part", "runs")))
        .drop("orders")
    )
    steps = spark.createDataFrame(order_steps(filters), "filter_order string, step int, before int, runs int")
    return steps_taken.join(steps, ["before", "runs"]).select("part", "filter_order", "step", *steps_taken.columns[3:])


def fails_text_filters(text: Column, words: Column) -> dict[str, Column]:
    """Filters on a single text: too few words, repetitive words, capitals, symbols."""
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * capitals > 5 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def flag_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document its source as ``part``, the filters A to E that it fails, and its labels.

    E fails for copies of a text that a document with a smaller id holds.
    Only digests of texts are compared and shuffled.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, WHITE), "")
    part = F.coalesce(F.col("source").cast("string"), F.lit(""))
    flags = (
        docs.select("doc_id", part.alias("part"), text.alias("text"), words.alias("words"))
        .select(
            "doc_id",
            "part",
            F.unhex(F.sha2(F.col("text"), 256)).alias("digest"),
            *(fails.alias(name) for name, fails in fails_text_filters(F.col("text"), F.col("words")).items()),
        )
        .transform(stored)
    )
    first = flags.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    labelled = labels.groupBy("doc_id").agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"),
    )
    return (
        flags.join(first.withColumn("first", F.lit(True)), ["digest", "doc_id"], "left")
        .withColumn("E", F.col("doc_id").isNotNull() & F.col("first").isNull())
        .join(labelled, "doc_id", "left")
        .select("doc_id", "part", *"ABCDE", "good", "toxic")
    )


def audit_text_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What the text filters A to E remove per source, in every order and step."""
    return audit_orders(flag_documents(docs, labels), "ABCDE", {"good": "good_lost", "toxic": "toxic_lost"})
