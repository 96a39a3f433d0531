"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction; a vector passes it when their inner product exceeds a
threshold.  The directions form a product code: after a random rotation, every
pair of a codeword for the first half of the dimensions and one for the second
half is a direction.  So a vector's filters are listed from two short tables
of inner products instead of being tried one by one.  Vectors that share a
filter are compared exactly, in double precision.

The number of directions follows the number of vectors, so buckets keep their
size on average; the threshold lets each vector pass ``PASSED`` filters on
average, which two vectors at cosine 0.95 share about half of.  Each vector
brings its list of filters: a pair counts only in the first filter it shares.
Buckets over ``BLOCK`` vectors are dealt out as pairs of blocks.  A bucket
gives link counts and a spanning forest, not its pairs.

Equal vectors are compared once.  Vectors that are null, zero, or hold null or
non-finite components link with nothing; neither do vectors of different
length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.components import connected_components
from cartwheel.llm.stored import stored

PASSED = 72
BLOCK = 2048
SEED = 7


@lru_cache(maxsize=8)
def product_code(size: int, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Rotation, the codewords of both halves and the threshold for vectors of ``size`` components."""
    chance = np.random.default_rng(SEED)
    wide = max(size, 64)  # short vectors are turned in a wider space, where directions lie evenly
    rotation = np.linalg.qr(chance.standard_normal((wide, wide)))[0][:size]
    half = wide // 2
    codes = [chance.standard_normal((words, n)) for n in (half, wide - half)]
    first, second = (c / np.linalg.norm(c, axis=1, keepdims=True) / np.sqrt(2) for c in codes)
    trial = chance.standard_normal((64, wide))
    trial /= np.linalg.norm(trial, axis=1, keepdims=True)
    passed = min(PASSED, words * words // 4)
    # the largest sums of two lists are sums of their largest numbers
    best = lambda code, part: np.sort(code @ part)[-passed:]
    scores = [np.add.outer(best(first, t[:half]), best(second, t[half:])).ravel() for t in trial]
    return rotation, first, second, float(np.mean([np.partition(s, -passed)[-passed] for s in scores]))


def filters_of(vector: np.ndarray, words: int) -> np.ndarray:
    """Numbers of all filters that a unit vector passes."""
    rotation, first, second, threshold = product_code(len(vector), words)
    turned = vector @ rotation
    half = first.shape[1]
    one, two = first @ turned[:half], second @ turned[half:]
    order = np.argsort(-two)
    count = np.searchsorted(-two[order], one - threshold, "right")
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return np.sort(np.repeat(np.arange(words), count) * words + order[nth])


def list_filters(words: int):
    def passed(vectors: pa.Array) -> pa.Array:
        found = []
        for v in vectors:
            v = np.array(v.values.to_numpy(), np.float64)
            v /= np.abs(v).max()
            found.append(filters_of(v / np.linalg.norm(v), words) + (len(v) << 44))
        return pa.array(found, pa.list_(pa.int64()))

    return F.arrow_udf(passed, "array<long>")


def linked(vectors: np.ndarray, filters: list[np.ndarray], side: np.ndarray, bucket: int, cosine: float) -> np.ndarray:
    """Which vectors of a bucket are linked, without pairs that share an earlier filter."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    near = vectors @ vectors.T >= cosine
    np.fill_diagonal(near, False)
    if side[0]:  # two different blocks: pairs within one of them are counted elsewhere
        near &= side[:, None] != side[None, :]
    rows = np.flatnonzero(near.any(axis=1))
    if len(rows):
        earlier = [filters[r][filters[r] < bucket] for r in rows]
        names, column = np.unique(np.concatenate(earlier), return_inverse=True)
        has = np.zeros((len(rows), len(names)), np.float32)
        has[np.repeat(np.arange(len(rows)), [len(e) for e in earlier]), column] = 1
        near[np.ix_(rows, rows)] &= has @ has.T == 0
    return near


def compare(cosine: float):
    """From sorted bucket members to (a, n) link counts and (a, b) links of a spanning forest."""

    def settle(group: pa.Table) -> Iterator[tuple[int, int | None, int]]:
        ids, copies = group["vec_id"].to_numpy(), group["copies"].to_numpy()
        vectors = np.array(group["embedding"].combine_chunks().flatten(), np.float64).reshape(len(ids), -1)
        filters = [np.array(f) for f in group["filters"].to_numpy()]
        side = group["side"].to_numpy()
        near = linked(vectors, filters, side, group["filter"][0].as_py(), cosine)
        for row in np.flatnonzero(near.any(axis=1)):
            yield int(ids[row]), None, int(copies[near[row]].sum())
        left = near.any(axis=1)
        while left.any():
            ahead = [int(left.argmax())]
            left[ahead] = False
            while ahead:
                at = ahead.pop()
                found = np.flatnonzero(near[at] & left)
                left[found] = False
                ahead += found.tolist()
                yield from ((int(ids[at]), int(ids[f]), 0) for f in found)

    def output(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[]] * 3
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["a", "b", "n"])

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest else table
            keys = table["bucket"].to_numpy()
            if not len(keys):
                continue
            starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            rest, rows = table.slice(int(starts[-1])), []
            for start, size in zip(starts[:-1].tolist(), np.diff(starts).tolist()):
                if size > 1:
                    rows += settle(table.slice(start, size))
            yield output(rows)
        if rest and len(rest) > 1:
            yield output(list(settle(rest)))

    return links


def near_duplicates(embeddings: DataFrame, cosine: float = 0.95, block: int = BLOCK) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every vector."""
    parts = F.col("embedding")
    sound = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(parts, lambda x: x != 0)
    classes = (
        embeddings.where(sound & F.col("vec_id").isNotNull())
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies"))
        .transform(stored)
    )
    words = isqrt(max(4096, 4 * classes.count())) + 1
    marked = classes.select(F.col("class_id").alias("vec_id"), "copies", "embedding", list_filters(words)("embedding").alias("filters")).transform(stored)
    sizes = marked.select(F.explode("filters").alias("filter")).groupBy("filter").agg(F.count("*").alias("size"))
    blocks = sizes.where("size > 1").select("filter", F.ceil(F.col("size") / block).alias("blocks"))
    mine = F.pmod(F.xxhash64("vec_id"), F.col("blocks"))
    members = (
        marked.select("vec_id", F.explode("filters").alias("filter"))
        .join(blocks, "filter")
        .withColumn("mine", mine)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "vec_id",
            "filter",
            F.xxhash64("filter", F.least("mine", "other"), F.greatest("mine", "other")).alias("bucket"),
            F.signum(F.col("mine") - F.col("other")).cast("int").alias("side"),
        )
    )
    found = (
        members.join(marked, "vec_id")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(compare(cosine), "a long, b long, n long")
        .transform(stored)
    )
    counts = found.where("b is null").groupBy("a").agg(F.sum("n").alias("n"))
    groups = connected_components(found.where("b is not null").select("a", "b"))
    placed = (
        classes.join(counts, classes["class_id"] == counts["a"], "left")
        .join(groups, classes["class_id"] == groups["node"], "left")
        .select(
            "embedding",
            (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "class_id").alias("component_id"),
        )
    )
    component = F.coalesce("component_id", "vec_id")
    return (
        embeddings.select("vec_id", F.when(sound, parts).alias("embedding"))
        .join(placed, "embedding", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
    )
