"""Personal data: direct identifiers by pattern, revealing terms by corpus co-occurrence.

Identifiers (mail and IP addresses, payment cards, phone numbers) are found in
each whole text.  Masking them is not enough when a rare term gives the person
away: a code name that turns up wherever one mail address does stands in for
that address.  Following information-theoretic sanitisation, a term ``t``
discloses an entity ``e`` when their pointwise mutual information comes close to
the information of the entity itself,

    log(N * df(e, t) / (df(e) * df(t))) >= disclosure * log(N / df(e)),

with document frequencies over the distinct texts of the whole corpus, as
copies are no evidence.  A pair needs ``support`` of them.  Every word of two or
more letters in a text with the entity can be such a term, however far apart they stand, and is
generalised wherever it occurs in the texts that hold both.  Near copies count
as texts of their own, so words that only they share are terms; drop them first.

Null and empty texts hold nothing.  Extra columns are kept, whatever their names;
only ``find_personal_data`` replaces a column ``pii_spans``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.quality import packed
from cartwheel.llm.spans import SPANS, by_start, listed
from cartwheel.llm.stored import stored

#: Kinds in the order in which spans that start together are listed.
KINDS = ("email", "ip", "card", "phone", "term")
PLACEHOLDERS = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]", "term": "[TERM]"}

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: A run of digits is tried once, from its start: no later start in it can do better.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(r"\w{2,}")
DIGIT = re.compile(r"[0-9]")


def passes_luhn(digits: str) -> bool:
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost non-overlapping mail addresses, sought from each @ so that long words cost no retries."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and (text[start - 1] in "._%+-" or text[start - 1].isascii() and text[start - 1].isalnum()):
            start -= 1
        found = EMAIL.match(text, start) if start < at else None
        if found:
            yield found.span()
            done = found.end()
        at = text.find("@", max(at + 1, done))


def identifiers(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of every direct identifier, by start, then kind."""
    found = [(start, 0, end) for start, end in emails(text)]
    if DIGIT.search(text):
        if text.count(".") > 2:
            for m in IP.finditer(text):
                if all(len(p.lstrip("0")) < 4 and int(p[-4:]) < 256 for p in m[0].split(".")):
                    found.append((m.start(), 1, m.end()))
        for m in CARD.finditer(text):
            if m.end() - m.start() > 11:
                digits = m[0].replace(" ", "").replace("-", "")
                if 12 <= len(digits) <= 19 and passes_luhn(digits):
                    found.append((m.start(), 2, m.end()))
        if "+" in text:
            for m in PHONE.finditer(text):
                if 9 <= len(DIGIT.findall(m[0])) <= 15:
                    found.append((m.start(), 3, m.end()))
    return [(start, KINDS[kind], end) for start, kind, end in sorted(found)]


SPAN_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32())]))


def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts with identifiers, packed, with the spans and the distinct kinds and values of these.

    Positions are code points, ends exclusive.
    """
    for batch in batches:
        rows, spans, entities = [], [], []
        for row, text in enumerate(batch["text"]):
            text = text.as_py() or ""
            if found := identifiers(text):
                rows.append(row)
                spans.append([{"start": s, "kind": k, "end": e} for s, k, e in found])
                entities.append(list({f"{k}:{text[s:e].lower()}" for s, k, e in found}))
        kept = batch.take(pa.array(rows, pa.int64()))
        columns = [kept["text_key"], packed(kept["text"]), pa.array(spans, SPAN_TYPE), pa.array(entities, pa.list_(pa.string()))]
        yield pa.RecordBatch.from_arrays(columns, ["text_key", "text", "spans", "entities"])


def free_words(text: str, found: list[dict]) -> Iterator[tuple[int, str, int]]:
    """(start, word, end) of every word that overlaps none of the spans, which are sorted by start."""
    at = covered = 0
    for m in WORD.finditer(text):
        while at < len(found) and found[at]["start"] < m.end():
            covered = max(covered, found[at]["end"])
            at += 1
        if covered <= m.start():
            yield m.start(), m[0].lower(), m.end()


def unpacked(text: bytes) -> str:
    return zstandard.ZstdDecompressor().decompress(text).decode()


def candidates(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The distinct words of each packed text outside its identifiers."""
    rows = zip(texts.to_pylist(), spans.to_pylist())
    return pa.array((list({word for _, word, _ in free_words(unpacked(t), s)}) for t, s in rows), pa.list_(pa.string()))


def term_spans(texts: pa.Array, spans: pa.Array, terms: pa.Array) -> pa.Array:
    """Every place of the given terms in each packed text."""
    rows = []
    for text, found, chosen in zip(texts, spans, terms):
        wanted = set(chosen.as_py() or ())
        places = free_words(unpacked(text.as_py()), found.as_py()) if wanted else ()
        rows.append([{"start": s, "kind": "term", "end": e} for s, word, e in places if word in wanted])
    return pa.array(rows, SPAN_TYPE)


def masked(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Each text with its spans replaced by the placeholder of their kind; overlaps give one."""
    out = []
    for text, found in zip(texts.to_pylist(), spans.to_pylist()):
        if text and found:
            parts, done = [], 0
            for s in found:
                if s["start"] >= done:
                    parts += [text[done : s["start"]], PLACEHOLDERS[s["kind"]]]
                done = max(done, s["end"])
            text = "".join([*parts, text[done:]])
        out.append(text)
    return pa.array(out, pa.string())


def words(text: str) -> set[str]:
    return {word.lower() for word in set(WORD.findall(text))}


def document_frequencies(docs: DataFrame) -> DataFrame:
    """(term, n_docs): in how many distinct texts each word occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[str, int] = {}
            for text in batch.column(0):
                for word in words(unpacked(text.as_py())):
                    seen[word] = seen.get(word, 0) + 1
            yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["term", "n"])

    texts = docs.where("text != ''").select(F.md5("text").alias("text_key"), F.arrow_udf(packed, "binary")("text").alias("text"))
    counts = texts.dropDuplicates(["text_key"]).select("text").mapInArrow(count, "term string, n long")
    return counts.groupBy("term").agg(F.sum("n").alias("n_docs"))


def shared_texts(found: DataFrame, support: int) -> DataFrame:
    """(text_key, entity, n_entity, term): each word of each text with an entity that ``support`` texts hold."""
    held = found.select("text_key", F.explode("entities").alias("entity"))
    often = held.groupBy("entity").agg(F.count("*").alias("n_entity")).where(F.col("n_entity") >= support)
    held = held.join(often, "entity").groupBy("text_key").agg(F.collect_list(F.struct("entity", "n_entity")).alias("held"))
    return (
        found.join(held, "text_key")
        .select("text_key", "held", F.arrow_udf(candidates, "array<string>")("text", "spans").alias("terms"))
        .select("text_key", "held", F.explode("terms").alias("term"))
        .select("text_key", "term", F.inline("held"))
    )


def disclosing_terms(shared: DataFrame, docs: DataFrame, disclosure: float, support: int) -> DataFrame:
    """(entity, term) pairs whose mutual information nears the information of the entity."""
    pairs = shared.groupBy("entity", "n_entity", "term").agg(F.count("*").alias("together"))
    total = F.lit(float(max(docs.select(F.md5("text")).distinct().count(), 1)))
    information = F.log(total * F.col("together") / (F.col("n_entity") * F.col("n_docs")))
    return (
        pairs.where(F.col("together") >= support)
        .join(document_frequencies(docs), "term")
        .where(information >= disclosure * F.log(total / F.col("n_entity")))
        .where(information > 0)
        .select("entity", "term")
    )


def find_personal_data(docs: DataFrame, disclosure: float = 0.9, support: int = 3) -> DataFrame:
    """``docs`` with column ``pii_spans``: identifiers and disclosing terms, by start, then kind.

    Spans depend on the text alone, so they are found once per distinct text
    that holds an identifier and joined back by the text's digest.
    """
    found = (
        docs.select(F.md5("text").alias("text_key"), "text")
        .mapInArrow(identified, f"text_key string, text binary, spans {SPANS}, entities array<string>")
        .dropDuplicates(["text_key"])
        .transform(stored)
    )
    shared = shared_texts(found, support)
    terms = (
        shared.join(disclosing_terms(shared, docs, disclosure, support), ["entity", "term"])
        .groupBy("text_key")
        .agg(F.collect_set("term").alias("terms"))
    )
    spans = found.join(terms, "text_key", "left").select(
        F.col("text_key").alias("_text_key"),
        by_start(F.concat("spans", F.arrow_udf(term_spans, SPANS)("text", "spans", "terms")), KINDS).alias("pii_spans"),
    )
    rows = docs.select(F.struct("*").alias("_row"), F.md5("text").alias("_text_key")).join(spans, "_text_key", "left")
    kept = [F.col("_row").getField(c).alias(c) for c in docs.columns if c != "pii_spans"]
    return rows.select(*kept, F.coalesce("pii_spans", F.array().cast(SPANS)).alias("pii_spans"))


def sanitise(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with identifiers and disclosing terms in ``text`` replaced by placeholders.

    ``n_chars``, where there is one, is brought up to date.
    """
    found = find_personal_data(docs.select("text", F.struct("*").alias("row")), **settings)
    clean = found.select("row", F.arrow_udf(masked, "string")("text", "pii_spans").alias("text"))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return clean.select(*(new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: identifiers by kind, a digest of them, and all spans as text."""
    found = find_personal_data(docs.select("doc_id", "text"))
    spans = F.col("pii_spans")
    of = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(of(kind).alias(f"n_{kind}") for kind in KINDS[:-1]),
        F.sha2(listed(F.filter(spans, lambda s: s["kind"] != "term")).cast("binary"), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
        of("term").alias("n_term"),
    )
