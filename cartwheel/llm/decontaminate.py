"""Benchmark passages in documents, found with few edits, by q-gram counting.

By the q-gram lemma a passage of ``n`` characters with ``k`` edits still shares
``n - q + 1 - k * q`` q-grams with the benchmark item, all on diagonals (text
position minus item position) at most ``k`` apart from its own.  Shared q-grams
are counted in overlapping bands of diagonals; a band that reaches the bound
is verified by an alignment that stays within it.

Texts are compared as UTF-8 bytes with A-Z lower-cased.  Items shorter than
``least`` bytes turn up in text by chance: they are no evidence and match nothing,
like empty and null items.  Null texts count as empty; repeated rows match alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes in a q-gram.
Q = 10
#: Bytes of benchmark text that travel with the tasks at once; more items mean more passes over the documents.
ITEM_BYTES = 8 << 20
#: Bytes of text whose q-grams are made at once.
TEXT_AT_ONCE = 1 << 20
SLOT_BITS = 20


def qgrams(text: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the Q bytes from each position."""
    count = len(text) - 7
    eight = np.empty(count, np.uint64)
    for i in range(min(8, count)):
        part = eight[i::8]
        part[:] = text[i : i + 8 * len(part)].view("<u8")
    return eight[: count - Q + 8] * np.uint64(0x9E3779B97F4A7C15) ^ eight[Q - 8 :] * np.uint64(0xC2B2AE3D27D4EB4F)


def align(item: np.ndarray, text: np.ndarray, width: int) -> tuple[int, int]:
    """Least edits of ``item`` against a part of ``text``, and where the part ends.

    Cell ``d`` of row ``i`` is the text position ``i + d``: only ``width``
    diagonals are looked at.
    """
    far = len(item) + width
    text = np.concatenate((text, np.zeros(max(0, far - len(text)), text.dtype)))
    steps = np.arange(width)
    row = np.zeros(width, np.int64)
    for i, byte in enumerate(item):
        without = np.append(row[1:], far) + 1
        row = np.minimum(row + (text[i : i + width] != byte), without)
        row = np.minimum.accumulate(row - steps) + steps
    best = int(row.argmin())
    return int(row[best]), len(item) + best


class ItemIndex:
    """The q-grams of some benchmark items, and where they occur."""

    def __init__(self, items: list[tuple[int, bytes]], max_edits: float):
        self.ids = np.array([i for i, _ in items], np.int64)
        self.texts = [np.frombuffer(t, np.uint8) for _, t in items]
        sizes = np.array([len(t) for t in self.texts])
        self.budget = np.minimum((sizes * max_edits).astype(int), (sizes - Q) // Q)
        self.least = sizes - Q + 1 - self.budget * Q
        self.step = 2 * self.budget + 1
        grams = [qgrams(t) for t in self.texts]
        item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        place = np.concatenate([np.arange(len(g)) for g in grams])
        grams = np.concatenate(grams)
        order = np.argsort(grams, kind="stable")
        self.item, self.place = item[order], place[order]
        self.grams, self.first, self.count = np.unique(grams[order], return_index=True, return_counts=True)
        self.slots = np.zeros(1 << SLOT_BITS, bool)
        self.slots[self.grams >> np.uint64(64 - SLOT_BITS)] = True

    def hits(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(text position, index of the gram) of all q-grams shared with an item."""
        places, found = [], []
        for at in range(0, len(text) - Q + 1, TEXT_AT_ONCE):
            grams = qgrams(text[at : at + TEXT_AT_ONCE + Q - 1])
            likely = np.flatnonzero(self.slots[grams >> np.uint64(64 - SLOT_BITS)])
            index = np.minimum(np.searchsorted(self.grams, grams[likely]), len(self.grams) - 1)
            same = self.grams[index] == grams[likely]
            places.append(likely[same] + at)
            found.append(index[same])
        return np.concatenate(places), np.concatenate(found)

    def matches(self, texts: list[bytes]) -> Iterator[tuple[int, int, int, int, int]]:
        """(text number, item id, edits, start, end) of the best match of each text and item."""
        joined = np.frombuffer(b"\0".join(texts) + b"\0" * Q, np.uint8)
        starts = np.cumsum([0] + [len(t) + 1 for t in texts])
        places, grams = self.hits(joined)
        count = self.count[grams]
        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        posting = np.repeat(self.first[grams], count) + nth
        item = self.item[posting]
        diagonal = np.repeat(places, count) - self.place[posting]
        text = np.searchsorted(starts, np.repeat(places, count), "right") - 1
        band = diagonal // self.step[item]
        keys = np.stack([np.tile(text, 2), np.tile(item, 2), np.concatenate((band, band - 1))])
        order = np.lexsort(keys[::-1])
        keys = keys[:, order]
        new = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))) if keys.size else np.empty(0, int)
        shared = np.diff(np.append(new, keys.shape[1]))
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for t, i, b in keys[:, new[shared >= self.least[keys[1, new]]]].T.tolist():
            own, budget, step = self.texts[i], int(self.budget[i]), int(self.step[i])
            low, end = int(starts[t]), int(starts[t + 1]) - 1
            start = b * step - budget
            # zeros stand for what lies before the text, so that every diagonal of the band exists
            before = np.zeros(max(0, low - start), np.uint8)
            region = np.concatenate((before, joined[max(low, start) : min(end, start + 2 * step + len(own) + 2 * budget)]))
            edits, stop = align(own, region, 2 * step + 2 * budget + 1)
            if edits <= budget:
                stop = min(stop, len(region))
                backwards = np.concatenate((np.zeros(budget, np.uint8), region[:stop][::-1]))
                size = align(own[::-1], backwards, 2 * budget + 1)[1] - budget
                found = (edits, max(0, start + stop - size - low), start + stop - low)
                best[t, i] = min(best.get((t, i), found), found)
        for (t, i), found in best.items():
            yield t, int(self.ids[i]), *found


def find_leaks(docs: DataFrame, benchmark: DataFrame, max_edits: float = 0.05, least: int = 2 * Q) -> DataFrame:
    """(doc_id, item_id, edits, start, end): the best match of every document and item that match.

    ``max_edits`` is the share of an item's bytes that may differ; places are
    code points of the text, the end exclusive.
    """
    text = F.coalesce("text", F.lit(""))
    items = benchmark.where((F.octet_length(text) >= max(least, Q)) & F.col("item_id").isNotNull())
    parts = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES + 1
    schema = "doc_id long, item_id long, edits int, start int, end int"
    names = ["doc_id", "item_id", "edits", "start", "end"]

    def scan(part: int) -> DataFrame:
        mine = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        held = [(r["item_id"], r["text"].encode().lower()) for r in mine.select("item_id", "text").distinct().collect()]
        index = ItemIndex(held, max_edits) if held else None

        def leaks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches if index else ():
                ids = batch["doc_id"]
                texts = [(t.as_py() or "").encode().lower() for t in batch["text"]]
                rows = [
                    (ids[t].as_py(), item, edits, len(texts[t][:start].decode(errors="ignore")), len(texts[t][:end].decode(errors="ignore")))
                    for t, item, edits, start, end in index.matches(texts)
                ]
                columns = zip(*rows) if rows else [[]] * 5
                types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        return docs.select("doc_id", "text").mapInArrow(leaks, schema)

    return reduce(DataFrame.unionByName, map(scan, range(parts)))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that hold a benchmark passage, with or without an id."""
    marked = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("key"))
    leaked = find_leaks(marked.select(F.col("key").alias("doc_id"), "row.text"), benchmark)
    return marked.join(leaked.select(F.col("doc_id").alias("key")).distinct(), "key", "left_anti").select("row.*")
