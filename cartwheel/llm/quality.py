"""Document quality by the perplexity of an n-gram model trained on trusted text.

The model is an interpolated modified Kneser-Ney model over UTF-8 bytes, so
one model serves every language and no word is unknown.  A document whose
perplexity exceeds the quantile that trusted documents of its language reach
is rejected.

Text is dealt into blocks of bounded size.  Each block asks for the n-grams it
holds; counts, contexts and lower orders are joined to the distinct n-grams
asked for, sharded by n-gram; the scores go back to the blocks that asked.  So
neither the model nor a document's n-grams ever meet in one place.

Trusted documents are labelled good and not toxic.  A fold of them is held out
of the training, and sets the thresholds.  A document is kept if its text is
null or empty, or its language has no held-out document.  Repeated labels
count as trusted only if they agree.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.stored import stored


#: UTF-8 bytes of text in a block, on average.
BLOCK_BYTES = 16 << 20
#: n-grams sorted at once.
GRAMS_AT_ONCE = 1 << 21
#: n-grams stored in a row.
GRAMS_IN_ROW = 1 << 16
#: One trusted document in so many is held out.
FOLDS = 5


def packed(texts: pa.Array) -> pa.Array:
    """Each text compressed, as it crosses the network twice."""
    pack = zstandard.ZstdCompressor(level=1).compress
    return pa.array((pack(t.as_py().encode()) if t.as_py() else None for t in texts), pa.binary())


def text_grams(text: bytes | None, order: int) -> np.ndarray:
    """One n-gram for each byte of the packed text: its last byte lowest, zeros before the start."""
    raw = zstandard.ZstdDecompressor().decompress(text) if text else b""
    padded = np.frombuffer(b"\0" * (order - 1) + raw, np.uint8)
    length = len(padded) - order + 1
    grams = np.zeros(length, np.int64)
    for i in range(order):
        grams = (grams << 8) | padded[i : i + length]
    return grams


def counted_grams(texts: Iterable[bytes | None], order: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of the texts, sorted, and how often each occurs."""
    grams, counts = np.empty(0, np.int64), np.empty(0, np.int64)
    waiting: list[np.ndarray] = []
    size = 0

    def fold() -> tuple[np.ndarray, np.ndarray]:
        new, n = np.unique(np.concatenate(waiting), return_counts=True)
        merged, place = np.unique(np.concatenate((grams, new)), return_inverse=True)
        return merged, np.bincount(place, np.concatenate((counts, n)), len(merged)).astype(np.int64)

    for text in texts:
        waiting.append(text_grams(text, order))
        size += len(waiting[-1])
        if size > GRAMS_AT_ONCE:
            grams, counts = fold()
            waiting, size = [], 0
    return fold() if waiting else (grams, counts)


def in_blocks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts and label cards of the same document in the same block.

    ``use`` is 0 for the texts; for a label card it is 1 for training, 2 for
    held-out and 3 for untrusted documents.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block = F.pmod(F.xxhash64("doc_id"), F.lit(size // BLOCK_BYTES + 1)).alias("block")
    trusted = F.min(F.coalesce((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0), F.lit(False)))
    fold = F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(FOLDS))
    cards = labels.groupBy("doc_id").agg(trusted.alias("trusted")).select(
        block,
        "doc_id",
        F.lit(None).cast("string").alias("lang"),
        F.lit(None).cast("binary").alias("text"),
        F.when(~F.col("trusted"), 3).when(fold == 0, 2).otherwise(1).alias("use"),
    )
    text = F.arrow_udf(packed, "binary")("text").alias("text")
    return docs.select(block, "doc_id", "lang", text, F.lit(0).alias("use")).unionByName(cards)


def split_block(block: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """The documents of a block, and what each is used for (0 without a label)."""
    use = block["use"].to_numpy()
    cards = dict(zip(block["doc_id"].filter(pa.array(use > 0)).to_pylist(), use[use > 0].tolist()))
    texts = block.filter(pa.array(use == 0))
    return texts, np.array([cards.get(i, 0) for i in texts["doc_id"].to_pylist()], np.int32)


def block_grams(blocks: DataFrame, order: int) -> DataFrame:
    """(block, gram, n): lists of the distinct n-grams of each block, and how often its training documents have them."""

    def grams(table: pa.Table) -> pa.Table:
        texts, use = split_block(table)
        of = lambda chosen: (texts["text"][int(i)].as_py() for i in np.flatnonzero(chosen))
        trained, counts = counted_grams(of(use == 1), order)
        others = np.setdiff1d(counted_grams(of(use != 1), order)[0], trained, assume_unique=True)
        gram, n = np.concatenate((trained, others)), np.concatenate((counts, np.zeros(len(others), np.int64)))
        ends = pa.array(np.append(np.arange(0, len(gram), GRAMS_IN_ROW), len(gram)), pa.int32())
        lists = [pa.ListArray.from_arrays(ends, pa.array(c)) for c in (gram, n.astype(np.int32))]
        return pa.table([pa.array([table["block"][0].as_py()] * (len(ends) - 1), pa.int64()), *lists], ["block", "gram", "n"])

    return blocks.groupBy("block").applyInArrow(grams, "block long, gram array<long>, n array<int>")


def last_bytes(gram: Column, count: int) -> Column:
    return gram.bitwiseAND(F.lit((1 << 8 * count) - 1))


def gram_losses(grams: DataFrame, order: int) -> DataFrame:
    """(gram, loss): minus the log probability of the last byte after those before, for every gram asked for."""
    counts = grams.where("n > 0").groupBy("gram").agg(F.sum("n").alias("n")).transform(stored)
    orders = {order: counts}
    for k in range(order - 1, 0, -1):  # lower orders count the different bytes before
        orders[k] = orders[k + 1].groupBy(last_bytes(F.col("gram"), k).alias("gram")).agg(F.count("*").alias("n"))

    def having(k: int) -> DataFrame:
        return orders[k].agg(F.lit(k).alias("k"), *(F.count_if(F.col("n") == i).alias(f"n{i}") for i in (1, 2, 3, 4)))

    seen = having(1)
    for k in range(2, order + 1):
        seen = seen.unionByName(having(k))
    discounts = {}
    for s in seen.collect():  # a row for each order
        share = s.n1 / max(s.n1 + 2 * s.n2, 1)
        estimate = [i - (i + 1) * share * s[f"n{i + 1}"] / s[f"n{i}"] if s[f"n{i}"] else 0.5 for i in (1, 2, 3)]
        discounts[s.k] = [min(max(d, 0.1), i - 0.1) for i, d in enumerate(estimate, 1)]

    found = grams.select("gram").distinct().withColumn("chance", F.lit(1 / 256))
    for k in range(1, order + 1):
        n, (one, two, more) = F.col("n"), discounts[k]
        taken = F.when(n == 1, one).when(n == 2, two).otherwise(more)
        context = F.shiftright("gram", 8)
        contexts = orders[k].groupBy(context.alias("context")).agg(F.sum("n").alias("total"), F.sum(taken).alias("spared"))
        kept = orders[k].select(F.col("gram").alias("last"), (n - taken).alias("kept"))
        if k == 1:  # at most 256 rows, and one
            kept, contexts = F.broadcast(kept), F.broadcast(contexts)
        last = last_bytes(F.col("gram"), k)
        chance = F.coalesce(F.col("kept") / F.col("total"), F.lit(0.0)) + F.coalesce(
            F.col("spared") / F.col("total"), F.lit(1.0)
        ) * F.col("chance")
        found = (
            found.withColumn("last", last)
            .withColumn("context", F.shiftright("last", 8))
            .join(contexts, "context", "left")
            .join(kept, "last", "left")
            .select("gram", chance.alias("chance"))
        )
    return found.select("gram", (-F.log("chance")).cast("float").alias("loss"))


def perplexities(docs: DataFrame, labels: DataFrame, order: int = 5) -> DataFrame:
    """(doc_id, lang, perplexity, held_out) for every document with text."""
    blocks = in_blocks(docs, labels)
    grams = block_grams(blocks, order).transform(stored)
    losses = gram_losses(grams.select(F.inline(F.arrays_zip("gram", "n"))), order).transform(stored)
    losses = grams.select("block", F.explode("gram").alias("gram")).join(losses, "gram")

    def score(table: pa.Table, known: pa.Table) -> pa.Table:
        texts, use = split_block(table)
        grams, losses = known["gram"].to_numpy(), known["loss"].to_numpy()
        by_gram = np.argsort(grams)
        grams, losses = grams[by_gram], losses[by_gram]
        means = []
        for text in texts["text"]:
            own = np.sort(text_grams(text.as_py(), order))
            means.append(losses[np.searchsorted(grams, own)].mean(dtype=float) if len(own) else None)
        return pa.table(
            {
                "doc_id": texts["doc_id"],
                "lang": texts["lang"],
                "perplexity": pa.array([None if m is None else float(np.exp(m)) for m in means], pa.float64()),
                "held_out": use == 2,
            }
        )

    schema = "doc_id long, lang string, perplexity double, held_out boolean"
    return blocks.groupBy("block").cogroup(losses.groupBy("block")).applyInArrow(score, schema)


def judge(docs: DataFrame, labels: DataFrame, quantile: float = 0.99) -> DataFrame:
    """(doc_id, lang, perplexity, threshold, kept) for every document."""
    scores = perplexities(docs, labels).withColumn("lang", F.coalesce("lang", F.lit(""))).transform(stored)
    limits = (
        scores.where("held_out")
        .groupBy("lang")
        .agg(F.percentile_approx("perplexity", quantile, 10_000).alias("threshold"))
    )
    kept = F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True))
    return scores.join(limits, "lang", "left").select("doc_id", "lang", "perplexity", "threshold", kept.alias("kept"))


def accepted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with their perplexity and the threshold of their language."""
    return judge(docs, labels).where("kept").select("doc_id", "lang", "perplexity", "threshold")


def drop_rejected(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rejected documents; of rows that share an id, all go if one is rejected.

    Rows without an id are judged by their text alone.
    """
    known = F.coalesce("doc_id", F.xxhash64(F.lit("no id"), "text"))
    judged = judge(docs.withColumn("doc_id", known), labels)
    rejected = judged.where(~F.col("kept")).select(F.col("doc_id").alias("key")).distinct()
    return docs.select(F.struct("*").alias("row"), known.alias("key")).join(rejected, "key", "left_anti").select("row.*")
