"""Byte-level vocabularies: reading rank files and splitting text into pre-tokens."""

from __future__ import annotations

import base64
import os

#: Contractions, words, numbers and punctuation with an optional leading space, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_rank_file() -> str:
    """The English byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def read_vocabulary(path: str) -> bytes:
    """The rank file as it is; its size is bounded by the vocabulary, so it can travel with every task."""
    with open(path, "rb") as file:
        return file.read()


def parse_ranks(vocabulary: bytes) -> dict[bytes, int]:
    """Token bytes and their merge ranks from lines of ``base64 rank``."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
