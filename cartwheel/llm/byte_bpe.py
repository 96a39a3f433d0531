"""Byte-level BPE encoding and decoding on a sentencepiece model built from a rank file.

The model is written straight from the vocabulary: every byte is mapped to one
printable character, each token becomes a piece of such characters scored by
its negative rank, and normalisation is the identity.  Merging the adjacent
pair with the best score is then the same as merging the pair of lowest rank.
Text is split into pre-tokens first and no merge crosses their borders.

Null text encodes to no tokens and decodes to no bytes.
"""

from __future__ import annotations

from array import array
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from cartwheel.llm.vocabulary import SPLIT_PATTERN, parse_ranks, read_vocabulary

#: Pre-tokens whose ids a worker remembers before it starts afresh.
CACHED_PRETOKENS = 150_000


def byte_characters() -> list[str]:
    """One printable, non-space character for each byte value."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


def build_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised sentencepiece BPE model; piece id = rank + 1, as id 0 is the unknown piece."""
    letters = byte_characters()
    model = model_format.ModelProto()
    model.trainer_spec.model_type = model_format.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(ranks) + 1
    for name in ("bos_id", "eos_id", "pad_id"):
        setattr(model.trainer_spec, name, -1)
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    kinds = model_format.ModelProto.SentencePiece
    model.pieces.add(piece="<unk>", score=0.0, type=kinds.UNKNOWN)
    for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
        model.pieces.add(piece="".join(letters[b] for b in token), score=-float(rank), type=kinds.NORMAL)
    return model.SerializeToString()


class PretokenEncoder:
    """Ids of pre-tokens as packed 32-bit integers, remembered while they fit the cache."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=build_model(ranks))
        self.letters = np.array([ord(c) for c in byte_characters()], dtype="<u4")
        self.known: dict[str, bytes] = {}

    def mapped(self, pretokens: list[str]) -> list[str]:
        """Each pre-token with its UTF-8 bytes written as printable characters."""
        raw = [p.encode() for p in pretokens]
        joined = self.letters[np.frombuffer(b"".join(raw), np.uint8)].tobytes().decode("utf-32-le")
        ends = list(accumulate(map(len, raw)))
        return [joined[end - len(r) : end] for r, end in zip(raw, ends)]

    def encode(self, pretokens: list[str]) -> np.ndarray:
        new = set(pretokens).difference(self.known)
        if new:
            if len(self.known) > CACHED_PRETOKENS:
                self.known = {}
                new = set(pretokens)
            merge = []
            for p in new:
                whole = self.ranks.get(p.encode())
                if whole is None:
                    merge.append(p)
                else:
                    self.known[p] = array("i", (whole,)).tobytes()
            for p, ids in zip(merge, self.processor.encode(self.mapped(merge), num_threads=1)):
                self.known[p] = array("i", [i - 1 for i in ids]).tobytes()
        return np.frombuffer(b"".join(map(self.known.__getitem__, pretokens)), np.int32)


@lru_cache(maxsize=1)
def worker_encoder(vocabulary: bytes) -> PretokenEncoder:
    """The encoder of a Python worker, which keeps what it knows from task to task."""
    return PretokenEncoder(parse_ranks(vocabulary))


def encoder(rank_file: str, pattern: str = SPLIT_PATTERN):
    """A function from a text column to its token ids (``array<int>``)."""
    vocabulary = read_vocabulary(rank_file)
    ranks = parse_ranks(vocabulary)
    if sorted(ranks.values()) != list(range(len(ranks))):
        raise ValueError("the ranks of a vocabulary must run from 0 without gaps")

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        known = worker_encoder(vocabulary)
        split = regex.compile(pattern).findall
        ids, ends = [], [0]
        for text in texts:
            found = known.encode(split(text.as_py() or ""))
            ids.append(found)
            ends.append(ends[-1] + len(found))
        values = np.concatenate(ids) if ids else np.empty(0, np.int32)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))

    return encode


def decoder(rank_file: str):
    """A function from a column of token ids back to the bytes of the text."""
    ranks = parse_ranks(read_vocabulary(rank_file))

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        token = sorted(ranks, key=ranks.__getitem__).__getitem__
        flat = ids.flatten().to_numpy()
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        ends = np.cumsum(lengths)
        return pa.array((b"".join(map(token, flat[e - n : e].tolist())) for e, n in zip(ends, lengths)), pa.binary())

    return decode


def encode_documents(docs: DataFrame, rank_file: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each whole text in column ``ids``."""
    return docs.withColumn(ids, encoder(rank_file)(F.col(text)))


def ids_digest(ids: Column) -> Column:
    """Lowercase hex SHA-256 of the decimal ids joined by one space."""
    return F.sha2(F.array_join(ids.cast("array<string>"), " ").cast("binary"), 256)


def round_trip(rank_file: str):
    """A function from a column of texts to their token ids and the bytes decoded from these ids."""
    encode, decode = encoder(rank_file).func, decoder(rank_file).func

    @F.arrow_udf("struct<ids:array<int>,decoded:binary>")
    def both(texts: pa.Array) -> pa.Array:
        ids = encode(texts)
        return pa.StructArray.from_arrays([ids, decode(ids)], ["ids", "decoded"])

    return both


def round_trip_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Per document: token count, digest of the ids, digest of the bytes decoded from them."""
    both = docs.select("doc_id", round_trip(rank_file)(F.col("text")).alias("both")).select("doc_id", "both.*")
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        ids_digest(F.col("ids")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
