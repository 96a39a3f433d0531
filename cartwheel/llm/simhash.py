"""Near copies by SimHash, with pigeonring filtering.

A fingerprint holds, for each of 64 bits, whether most word shingles of the
text have it set in their hash.  Texts are linked when their fingerprints
differ in at most ``max_bits`` bits.

Candidates come from the pigeonring principle.  With the bits in a ring of
``max_bits + 1`` segments, two linked fingerprints have a segment from which
every chain of consecutive segments stays within its share of the bit budget:
the first segment is equal, and the first two differ in one bit at most.  Both
segments make the key of a join.  To meet a neighbour with one bit more, a
fingerprint also goes to the keys with one of its zero bits raised.

Only distinct fingerprints are compared.  A bucket yields a spanning forest of
its links, never all pairs, and a large bucket is dealt out as pairs of blocks.

Texts without words have fingerprint zero and link like any other.  Null text
counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.components import connected_components
from cartwheel.llm.stored import stored

SEED = 42
#: Fingerprints compared with each other at once.
BLOCK = 2048
#: Shingles whose bits are counted at once.
SHINGLES_AT_ONCE = 1 << 15


def fingerprint(text: str | None, shingle: int) -> int:
    """The fingerprint of one text, as a signed 64-bit integer."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    if len(words) > shingle:
        starts, ends = starts[: 1 - shingle or None], ends[shingle - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    counts = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    starts, ends = starts.tolist(), ends.tolist()
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        part = zip(starts[at : at + SHINGLES_AT_ONCE], ends[at : at + SHINGLES_AT_ONCE])
        hashes = np.array([digest(joined[s:e], SEED) for s, e in part], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(counts * 2 > len(starts), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, shingle: int, text: str = "text") -> DataFrame:
    """``docs`` with column ``fingerprint``."""

    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint(t.as_py(), shingle) for t in texts), pa.int64())

    return docs.withColumn("fingerprint", F.arrow_udf(fingerprints, "long")(F.col(text)))


def ring_keys(value: Column, max_bits: int) -> Column:
    """(key, own) for each segment and the next: the two as they are, and with a zero bit of the next raised."""
    count = max_bits + 1
    edges = [64 * i // count for i in range(count + 1)]
    keys = []
    for i in range(count):
        after = (i + 1) % count
        masks = [((1 << edges[j + 1]) - 1) ^ ((1 << edges[j]) - 1) for j in (i, after)]
        both = masks[0] | masks[1]
        kept = value.bitwiseAND(F.lit(both - (1 << 64) if both >> 63 else both))
        key = lambda bits: F.xxhash64(F.lit(i), bits)
        keys.append(F.array(F.struct(key(kept).alias("key"), F.lit(True).alias("own"))))
        raised = [
            F.when(value.bitwiseAND(F.lit(bit)) == 0, F.struct(key(kept.bitwiseOR(F.lit(bit))).alias("key"), F.lit(False).alias("own")))
            for bit in ((1 << b) - (1 << 64 if b == 63 else 0) for b in range(edges[after], edges[after + 1]))
        ]
        keys.append(F.filter(F.array(*raised), lambda k: k.isNotNull()))
    return F.flatten(F.array(*keys))


def forest(values: np.ndarray, own: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join all fingerprints of a bucket that are linked through its own ones."""
    links, left = [], np.ones(len(values), bool)
    bits = values.view(np.uint64)  # of signed numbers, the bits of the absolute value would count
    for first in np.flatnonzero(own):
        if not left[first]:
            continue
        left[first] = False
        ahead = [first]
        while ahead:
            at = ahead.pop()
            near = left & (np.bitwise_count(bits ^ bits[at]) <= max_bits)
            if not own[at]:
                near &= own
            found = np.flatnonzero(near)
            left[found] = False
            links += [(int(values[at]), int(values[f])) for f in found]
            ahead += found.tolist()
    return links


def bucket_links(members: DataFrame, max_bits: int, limit: int | None) -> DataFrame:
    """(a, b, large) of each bucket (key, fingerprint, own); one with over ``limit`` rows gives only its key."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def settle(keys, values, own):
            starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
            sizes = np.diff(np.append(starts, len(keys)))
            a, b, large = [], [], []
            for start, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
                if limit and size > limit:
                    a.append(None), b.append(None), large.append(int(keys[start]))
                elif own[start : start + size].any():
                    for x, y in forest(values[start : start + size], own[start : start + size], max_bits):
                        a.append(x), b.append(y), large.append(None)
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (a, b, large)], ["a", "b", "large"])

        rest: list[np.ndarray] = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)]
        for batch in batches:
            new = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            whole = [np.concatenate(pair) for pair in zip(rest, new)]
            if not len(whole[0]):
                continue
            # the last bucket may go on in the next batch; one beyond the limit needs no more than its size
            last = int(np.searchsorted(whole[0], whole[0][-1]))
            rest = [c[last:] if not limit else c[last : last + limit + 1] for c in whole]
            if last:
                yield settle(*(c[:last] for c in whole))
        if len(rest[0]):
            yield settle(*rest)

    keyed = members.select("key", "fingerprint", "own").repartition("key").sortWithinPartitions("key")
    return keyed.mapInArrow(link, "a long, b long, large long")


def fingerprint_links(values: DataFrame, max_bits: int, block: int = BLOCK) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits`` of each other."""
    members = values.select("fingerprint", F.inline(ring_keys(F.col("fingerprint"), max_bits)))
    found = bucket_links(members, max_bits, block).transform(stored)
    large = found.where("large is not null").select(F.col("large").alias("key"))
    if not large.isEmpty():
        crowd = members.join(large, "key")
        sizes = crowd.groupBy("key").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
        mine = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
        pairs = (
            crowd.join(sizes, "key")
            .withColumn("mine", mine)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select(F.xxhash64("key", F.least("mine", "other"), F.greatest("mine", "other")).alias("key"), "fingerprint", "own")
        )
        found = found.unionByName(bucket_links(pairs, max_bits, None))
    return found.where("large is null").select("a", "b")


def near_copies(docs: DataFrame, shingle: int, max_bits: int, block: int = BLOCK) -> DataFrame:
    """(doc_id, fingerprint, component_id): the smallest id reachable over links, for every document."""
    marked = with_fingerprints(docs.select("doc_id", "text"), shingle).select("doc_id", "fingerprint").transform(stored)
    values = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).transform(stored)
    groups = connected_components(fingerprint_links(values, max_bits, block))
    placed = values.join(groups, values["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    least = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return marked.join(placed.join(least, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def fingerprint_groups(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``near_copies`` with the fingerprint as 16 hexadecimal digits."""
    return near_copies(docs, shingle, max_bits).withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def drop_near_copies(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """``docs`` with the document of smallest id of each group, once if it was delivered repeatedly.

    Rows without an id stay.  Of rows with the same id and text, any one is kept.
    """
    later = near_copies(docs, shingle, max_bits).where("doc_id > component_id").select("doc_id").distinct()
    first = docs.join(later, "doc_id", "left_anti").select(*docs.columns)
    again = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id").transform(stored)
    if again.isEmpty():
        return first
    repeated = first.join(again, "doc_id", "left_semi").withColumn("_text_key", F.md5("text"))
    once = repeated.dropDuplicates(["doc_id", "_text_key"]).select(*docs.columns)
    return first.join(again, "doc_id", "left_anti").select(*docs.columns).unionByName(once)
