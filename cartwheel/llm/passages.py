"""Removing passages that an earlier document holds already, with a sparse suffix array.

Every byte covered by a string of ``LENGTH`` bytes that also starts in a
document with a smaller id is removed.  Sorting the suffixes of every position
would move each byte many times over, so only anchored suffixes are sorted: of
the ``GRAM``-byte strings inside each ``LENGTH`` bytes, those with the least
hash.  Equal strings have equal anchors, so no repeat is missed.

1. Anchors that no second document shares are dropped.  Those that several
   documents of one batch share are known at once, so a passage that everybody
   has sends one row per batch to the comparison, not one per document.
2. The suffixes at the remaining anchors, with the bytes before them, are
   range-partitioned by their leading bytes with splitters sampled by Spark,
   and sorted locally.  The bytes before them, nearest first, and then ids break
   ties: a frequent suffix spans partitions, but equal surroundings stay together.
3. Each batch of sorted suffixes compares its strings of ``LENGTH`` bytes.
   Suffixes at its borders may go on in the next batch; their first strings
   are compared across borders afterwards.

Null text counts as empty.  Ids must tell texts apart; exact copies of a row
are treated alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.stored import stored

#: Bytes of the shortest passage, and of the strings that anchor it.
LENGTH, GRAM = 50, 16
BEFORE = LENGTH - GRAM
#: Bytes of text looked at together.
TEXT_AT_ONCE = 1 << 20
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def running(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """The least or largest of each ``width`` neighbouring values."""
    size, out = 1, values
    while size < width:
        step = min(size, width - size)
        out = best(out[:-step], out[step:])
        size += step
    return out


def anchors(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place, hash) of the anchors of a text."""
    places, hashes = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for at in range(0, len(text) - LENGTH + 1, TEXT_AT_ONCE):
        part = text[at : at + TEXT_AT_ONCE + LENGTH - 1]
        count = len(part) - 7
        eight = np.empty(count, np.uint64)
        for i in range(8):
            column = eight[i::8]
            column[:] = part[i : i + 8 * len(column)].view("<u8")
        eight *= FACTOR
        grams = eight[:-8] ^ (eight[8:] >> np.uint64(29))
        grams *= FACTOR
        grams ^= grams >> np.uint64(32)
        least = running(grams, BEFORE + 1, np.minimum)
        ends = np.zeros(BEFORE, np.uint64)
        reached = running(np.concatenate((ends, least, ends)), BEFORE + 1, np.maximum)
        found = np.flatnonzero(grams == reached)
        places.append(found + at)
        hashes.append(grams[found])
    place, first = np.unique(np.concatenate(places), return_index=True)
    return place, np.concatenate(hashes)[first]


def runs(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal neighbours starts."""
    return np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)


def several_documents(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row of sorted ``keys``, whether its key has more than one id."""
    starts = runs(keys)
    if not len(starts):
        return np.empty(0, bool)
    differ = np.minimum.reduceat(ids, starts) != np.maximum.reduceat(ids, starts)
    return np.repeat(differ, np.diff(np.append(starts, len(keys))))


def batch_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, doc_id, place, known); rows already known to be shared, but one, get a key of their own."""
    for batch in batches:
        first: dict[str, int] = {}
        for i, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            text = text.as_py()
            if text and i is not None:
                first[text] = min(i, first.get(text, i))
        found = [(i, *anchors(np.frombuffer(t.encode(), np.uint8))) for t, i in first.items()]
        if not found:
            continue
        ids = np.repeat([i for i, _, _ in found], [len(p) for _, p, _ in found]).astype(np.int64)
        place = np.concatenate([p for _, p, _ in found]).astype(np.int32)
        key = np.concatenate([h for _, _, h in found]).view(np.int64)
        order = np.argsort(key, kind="stable")
        key, ids, place = key[order], ids[order], place[order]
        known = several_documents(key, ids)
        spread = known.copy()
        spread[runs(key)] = False
        own = (ids.view(np.uint64) * FACTOR ^ place.astype(np.uint64)) * FACTOR
        key = np.where(spread, own.view(np.int64), key)
        order = np.lexsort((place, ids))
        yield pa.RecordBatch.from_arrays([pa.array(c[order]) for c in (key, ids, place, known)], ["key", "doc_id", "place", "known"])


def shared_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The anchors that more than one document has; keys at the border of a batch count as shared."""
    for batch in batches:
        key, ids, place = (batch[c].to_numpy() for c in ("key", "doc_id", "place"))
        shared = several_documents(key, ids) | batch["known"].to_numpy(zero_copy_only=False)
        shared |= (key == key[0]) | (key == key[-1]) if len(key) else False
        yield pa.RecordBatch.from_arrays([pa.array(ids[shared]), pa.array(place[shared])], ["doc_id", "place"])


def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(suffix, behind, doc_id, place): the bytes from each anchor on, and those before it, nearest first."""
    for batch in batches:
        rows: list[list] = [[], [], [], []]
        for i, text, places in zip(batch["doc_id"], batch["text"], batch["places"]):
            if places.as_py() is None or text.as_py() is None:
                continue
            raw, places = text.as_py().encode(), sorted(set(places.as_py()))
            rows[0] += [raw[p : p + LENGTH] for p in places]
            rows[1] += [raw[max(0, p - BEFORE) : p][::-1] for p in places]
            rows[2] += [i.as_py()] * len(places)
            rows[3] += places
        types = [pa.binary(), pa.binary(), pa.int64(), pa.int32()]
        table = pa.Table.from_arrays([pa.array(r, t) for r, t in zip(rows, types)], ["suffix", "behind", "doc_id", "place"])
        yield from table.to_batches(max_chunksize=20_000)


def padded(strings: pa.Array, width: int) -> np.ndarray:
    """The strings as rows of bytes, filled up with zeros."""
    return np.frombuffer(b"".join(s.ljust(width, b"\0") for s in strings.to_pylist()), np.uint8).reshape(-1, width)


def spans_by_document(value: np.ndarray, owner: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """(value, document, spans) once for each value and document; strings that overlap or touch make one span."""
    order = np.lexsort((start, owner, value))
    value, owner, start = value[order], owner[order], start[order].astype(np.int32)
    new_row, new_span = np.ones(len(start), bool), np.ones(len(start), bool)
    new_row[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    new_span[1:] = new_row[1:] | (start[1:] > start[:-1] + LENGTH)
    row, span = np.flatnonzero(new_row), np.flatnonzero(new_span)
    ends = start[np.append(span[1:], len(start)) - 1] + np.int32(LENGTH) if len(span) else start
    spans = pa.StructArray.from_arrays([pa.array(start[span]), pa.array(ends)], ["start", "end"])
    offsets = np.searchsorted(span, np.append(row, len(start))).astype(np.int32)
    return value[row], owner[row], pa.ListArray.from_arrays(pa.array(offsets), spans)


def repeated_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, spans, open): strings that an earlier document has.

    A string that is the first of its batch, at a border, has its hash in
    ``open``: an earlier batch may hold an earlier document with it.  All places
    of such a string in a document share a row, however often the text repeats it.
    """
    for batch in batches:
        if not len(batch):
            continue
        ids, place = batch["doc_id"].to_numpy(), batch["place"].to_numpy().astype(np.int64)
        before, after = padded(batch["behind"], BEFORE)[:, ::-1], padded(batch["suffix"], LENGTH)
        size = np.array([len(s) for s in batch["suffix"].to_pylist()])
        # how many bytes each suffix shares with the first or last: what goes on beyond the border starts like them
        reach = np.maximum(*(np.cumprod(after == after[edge], axis=1).sum(axis=1) for edge in (0, -1)))
        text = np.concatenate((before, after), axis=1).astype(np.uint64) + np.uint64(1)
        # a string's hash follows from those of the one before it: one byte leaves, one comes
        out = np.uint64(pow(int(FACTOR), LENGTH, 1 << 64))
        rolled = np.zeros(len(ids), np.uint64)
        hashes = np.empty((len(ids), BEFORE + 1), np.uint64)
        for i in range(text.shape[1]):
            rolled = rolled * FACTOR + text[:, i]
            if i >= LENGTH:
                rolled -= text[:, i - LENGTH] * out
            if i >= LENGTH - 1:
                hashes[:, i - LENGTH + 1] = rolled
        back = np.arange(BEFORE, -1, -1)  # bytes of the string before the anchor
        real = (place[:, None] >= back) & (size[:, None] >= LENGTH - back)
        row, column = np.nonzero(real)
        value, start, owner = hashes[row, column], place[row] - back[column], ids[row]
        border = LENGTH - back[column] <= reach[row]
        order = np.argsort(value, kind="stable")
        value, start, owner, border = value[order], start[order], owner[order], border[order]
        first = runs(value)
        least = np.repeat(np.minimum.reduceat(owner, first), np.diff(np.append(first, len(value)))) if len(first) else owner
        late, unsure = owner > least, border & (owner == least)
        for rows, opened in ((late, False), (unsure, True)):
            found, doc_id, spans = spans_by_document(value[rows] if opened else np.zeros(rows.sum(), np.uint64), owner[rows], start[rows])
            found = pa.array(found.view(np.int64), mask=np.full(len(found), not opened))
            yield pa.RecordBatch.from_arrays([pa.array(doc_id), spans, found], ["doc_id", "spans", "open"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, spans): the byte ranges of each document that an earlier one holds; they may overlap."""
    texts = docs.select("doc_id", "text")
    # an exact copy goes whole, and its first document stands for it in all comparisons
    key = F.md5("text").alias("text_key")
    copies = (
        texts.select("doc_id", key, F.octet_length("text").alias("end"))
        .where(F.col("end") >= LENGTH)
        .join(texts.groupBy(key).agg(F.min("doc_id").alias("first_id")), "text_key")
        .where("doc_id > first_id")
        .select("doc_id", F.array(F.struct(F.lit(0).alias("start"), "end")).alias("spans"))
        .transform(stored)
    )
    shared = (
        texts.mapInArrow(batch_anchors, "key long, doc_id long, place int, known boolean")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(shared_anchors, "doc_id long, place int")
        .groupBy("doc_id")
        .agg(F.collect_list("place").alias("places"))
        .join(copies, "doc_id", "left_anti")
        .transform(stored)
    )
    sorted_suffixes = (
        texts.join(shared, "doc_id", "left")
        .mapInArrow(suffixes, "suffix binary, behind binary, doc_id long, place int")
        .repartitionByRange("suffix", "behind", "doc_id")
        .sortWithinPartitions("suffix", "behind", "doc_id")
    )
    found = sorted_suffixes.mapInArrow(
        repeated_strings, "doc_id long, spans array<struct<start:int,end:int>>, open long"
    ).transform(stored)
    border = found.where("open is not null")
    earliest = border.groupBy("open").agg(F.min("doc_id").alias("first_id"))
    across = border.join(earliest, "open").where("doc_id > first_id").select("doc_id", "spans")
    spans = found.where("open is null").select("doc_id", "spans").unionByName(across).unionByName(copies)
    return spans.groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """What is left of each text, and the ranges removed, merged."""
    rows = []
    for text, found in zip(texts, spans.to_pylist()):
        raw, merged = (text.as_py() or "").encode(), []
        for s in sorted((s["start"], s["end"]) for s in found or ()):
            if merged and s[0] <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], s[1])
            else:
                merged.append([*s])
        kept, done = [], 0
        for start, end in merged:
            kept.append(raw[done:start])
            done = end
        rows.append({"kept": b"".join([*kept, raw[done:]]), "removed": [{"start": s, "end": e} for s, e in merged]})
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    return pa.array(rows, pa.struct([("kept", pa.binary()), ("removed", spans_type)]))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, text, kept, removed): the bytes left of every document, and the ranges removed."""
    parts = F.arrow_udf(cut, "struct<kept:binary,removed:array<struct<start:int,end:int>>>")("text", "spans")
    return (
        docs.select("doc_id", "text")
        .join(repeated_spans(docs), "doc_id", "left")
        .select("doc_id", "text", parts.alias("parts"))
        .select("doc_id", "text", "parts.*")
    )


def repeats_report(docs: DataFrame) -> DataFrame:
    """Per document: its bytes, how many were removed in how many spans, and a digest of the rest."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return remove_repeats(docs).select(
        "doc_id",
        size.alias("n_bytes"),
        (size - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
