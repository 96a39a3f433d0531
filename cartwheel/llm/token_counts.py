"""Token counts of documents under a unigram model, by dynamic programming over a shared trie.

The best segmentation of a string under a unigram model is found by a forward
pass: the best score of a prefix extends the best score of a shorter prefix by
one token.  Pre-tokens that begin alike share these forward scores.  Distinct
pre-tokens are therefore visited in sorted order, which is a depth-first walk
of their trie: scores are computed once per trie node, and each terminal node
keeps the number of tokens of its best segmentation.  A document's count is
the sum over its pre-tokens.

Tokens are scored by Zipf's law over their rank in the vocabulary; single
bytes, which exist to spell what no other token covers, score as the rarest
token.  Equal scores are settled for fewer tokens.  Null and empty texts have
no tokens.
"""

from __future__ import annotations

import math
from functools import lru_cache
from os.path import commonprefix

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.vocabulary import SPLIT_PATTERN, parse_ranks, read_vocabulary

#: Terminal counts a worker remembers before it starts afresh.
CACHED_PRETOKENS = 150_000
#: Characters of text whose pre-tokens are inserted together.
CHARACTERS_AT_ONCE = 4_000_000


def unigram_scores(ranks: dict[bytes, int]) -> dict[bytes, float]:
    """Log probabilities by Zipf's law over the ranks."""
    total = math.log(sum(1 / (r + 1) for r in range(len(ranks))))
    rarest = -math.log(len(ranks)) - total
    return {t: rarest if len(t) == 1 else -math.log(rank + 1) - total for t, rank in ranks.items()}


def with_endings(scores: dict[bytes, float]) -> dict[bytes, float]:
    """The scores, and minus infinity for each proper ending of a token that is none itself."""
    endings = {t[i:]: -math.inf for t in scores for i in range(1, len(t))}
    return endings | scores


def terminal_counts(strings: set[bytes], scores: dict[bytes, float]) -> dict[bytes, int]:
    """Token count of each string's best segmentation; shared prefixes are scored once.

    ``scores`` comes from ``with_endings``: a token is sought backwards from
    its end, and the search stops where no token ends like this.
    """
    found: dict[bytes, int] = {}
    score_of = scores.get
    # of the first i bytes on the current path: best score, and token count
    forward, tokens = [0.0], [0]
    path = b""
    for s in sorted(strings):
        shared = len(commonprefix((path, s)))
        del forward[shared + 1 :], tokens[shared + 1 :]
        for end in range(shared + 1, len(s) + 1):
            best, fewest = -math.inf, 0
            for start in range(end - 1, -1, -1):
                score = score_of(s[start:end])
                if score is None:
                    break
                score += forward[start]
                if score > best or score == best and tokens[start] < fewest:
                    best, fewest = score, tokens[start]
            forward.append(best)
            tokens.append(fewest + 1)
        found[s] = tokens[-1]
        path = s
    return found


@lru_cache(maxsize=1)
def worker_counts(vocabulary: bytes) -> tuple[dict[bytes, float], dict[str, int]]:
    """Scores and known terminal counts of a Python worker, kept from task to task."""
    return with_endings(unigram_scores(parse_ranks(vocabulary))), {}


def token_counter(rank_file: str, pattern: str = SPLIT_PATTERN):
    """A function from a text column to its number of unigram tokens."""
    vocabulary = read_vocabulary(rank_file)

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        scores, known = worker_counts(vocabulary)
        split = regex.compile(pattern).findall
        counts: list[int] = []

        def settle(waiting: list[list[str]]) -> None:
            new = set().union(*waiting).difference(known)
            if len(known) + len(new) > CACHED_PRETOKENS:
                known.clear()
                new = set().union(*waiting)
            terminals = terminal_counts({p.encode() for p in new}, scores)
            known.update((p, terminals[p.encode()]) for p in new)
            counts.extend(sum(map(known.__getitem__, pretokens)) for pretokens in waiting)

        waiting, size = [], 0
        for text in texts:
            text = text.as_py() or ""
            waiting.append(split(text))
            size += len(text)
            if size > CHARACTERS_AT_ONCE:
                settle(waiting)
                waiting, size = [], 0
        settle(waiting)
        return pa.array(counts, pa.int64())

    return count


def count_tokens(docs: DataFrame, rank_file: str, text: str = "text", count: str = "n_tokens") -> DataFrame:
    """``docs`` with the unigram token count of each whole text in column ``count``."""
    return docs.withColumn(count, token_counter(rank_file)(F.col(text)))
