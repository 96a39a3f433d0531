"""Quality rules that reject badly built texts, run as a cascade.

A rule looks at one text and says whether to reject it.  The first rule that
rejects ends the work on a text, so it pays to run cheap rules that reject
much first.  Every task tries all rules on its first texts, measures how long
each takes and what it rejects, and then runs them by rejections per second:
each next rule is the best one on the sample's texts that the rules before it
let pass.  The order changes the cost only, never the verdict, so a task that
runs again gives the same rows.

The rules are language-independent: they look at symbols, capitals, numbers,
repetition and the shape of words and lines.  Whole texts are read.  A null or empty text has no
words and is rejected as too short.  Repeated rows are judged each, and an
empty table gives no rows.  Only the id and the text are read, so other columns can't clash.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property
from itertools import chain, islice
from time import perf_counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Texts per task on which the order of the rules is estimated.
SAMPLE = 200
WINDOW = 8


def repeated_positions(words: Sequence[bytes], window: int) -> int:
    """How many words lie in a run of ``window`` words that occurs at least twice."""
    if len(words) <= window:
        return 0
    seen: dict[bytes, int] = {}
    ids = np.fromiter((seen.setdefault(word, len(seen)) for word in words), np.int64, len(words))
    width = 1
    while width < window:  # number the runs of growing width by pairs of shorter runs
        step = min(width, window - width)
        pairs = ids[:-step] * (ids.max() + 1) + ids[step:]
        ids = np.unique(pairs, return_inverse=True)[1]
        width += step
    starts = np.flatnonzero(np.bincount(ids)[ids] > 1)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + window, -1)
    return int(np.count_nonzero(np.cumsum(change)))


class Text:
    """One text and what rules measure on it, each worked out when first asked for."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode().split()

    @cached_property
    def lines(self) -> list[bytes]:
        return [line for line in self.text.encode().split(b"\n") if line.strip()]

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, " \t\n\v\f\r"))

    @cached_property
    def symbols(self) -> int:
        return sum(map(self.text.count, "#*$%&|<>"))

    @cached_property
    def repeated_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def repeated_words(self) -> int:
        return repeated_positions(self.words, WINDOW)

    def fails_base(self) -> bool:
        """Too short, or mostly made of repeated runs of words."""
        return len(self.words) < 20 or 100 * self.repeated_words > 30 * len(self.words)


Rule = Callable[[Text], bool]


def symbol_heavy(text: Text) -> bool:
    """A symbol for every ten words or more."""
    return 10 * text.symbols >= len(text.words)


def shouting(text: Text) -> bool:
    """Three in ten characters are capitals."""
    return 10 * len(re.findall("[A-Z]", text.text)) > 3 * text.word_chars


def odd_word_length(text: Text) -> bool:
    """Words of under two or over fifteen characters on average."""
    return not 2 * len(text.words) <= text.word_chars <= 15 * len(text.words)


def few_letters(text: Text) -> bool:
    """Under six in ten characters are letters."""
    return 10 * len(re.findall(r"[^\W\d_]", text.text)) < 6 * text.word_chars


def stuttering(text: Text) -> bool:
    """One in ten words repeats the word before it."""
    return 10 * sum(a == b for a, b in zip(text.words, text.words[1:])) > len(text.words)


def repeats_lines(text: Text) -> bool:
    """Three in ten lines repeat an earlier one."""
    return 10 * text.repeated_lines > 3 * len(text.lines)


def one_pair_dominates(text: Text) -> bool:
    """One pair of neighbouring words makes up a fifth of all pairs."""
    pairs = Counter(zip(text.words, text.words[1:]))
    return 5 * max(pairs.values(), default=0) > len(text.words)


RULES: tuple[Rule, ...] = (
    symbol_heavy,
    shouting,
    odd_word_length,
    few_letters,
    stuttering,
    repeats_lines,
    one_pair_dominates,
)


def cascade_order(rejected: np.ndarray, seconds: np.ndarray) -> list[int]:
    """The rules by rejections per second, each judged on what the rules before it let pass.

    ``rejected`` says for each text of the sample and each rule whether it is
    rejected; ``seconds`` is the time each rule took for the sample.
    """
    left, order = np.ones(len(rejected), bool), []
    while len(order) < len(seconds):
        gain = rejected[left].sum(axis=0) / np.maximum(seconds, 1e-9)
        best = min((i for i in range(len(seconds)) if i not in order), key=lambda i: (-gain[i], seconds[i]))
        order.append(best)
        left &= ~rejected[:, best]
    return order


def try_rules(texts: Iterable[Text], rules: Sequence[Rule]) -> list[Rule]:
    """``rules`` in the order that rejects ``texts`` soonest."""
    rejected, seconds = [], np.zeros(len(rules))
    for text in texts:
        verdicts = []
        for i, rule in enumerate(rules):
            start = perf_counter()
            verdicts.append(rule(text))
            seconds[i] += perf_counter() - start
        rejected.append(verdicts)
    return [rules[i] for i in cascade_order(np.array(rejected, bool).reshape(-1, len(rules)), seconds)]


REPORT = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [(name, pa.bool_()) for name in ("base_failed", "kept")]
)


def judge_texts(docs: DataFrame, rules: Sequence[Rule] = RULES, sample: int = SAMPLE) -> DataFrame:
    """Per document: counts of words, symbols and repetition, and whether it passes all rules.

    A document whose counts fail already is never shown to the rules.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((i.as_py(), text.as_py()) for batch in batches for i, text in zip(*batch.columns))
        first = list(islice(rows, sample))
        order = try_rules((text for text in (Text(t) for _, t in first) if not text.fails_base()), rules)
        done = []
        for doc_id, text in chain(first, rows):
            text = Text(text)
            failed = text.fails_base()
            kept = not failed and not any(rule(text) for rule in order)
            counts = (len(text.words), text.word_chars, text.symbols, text.repeated_lines, text.repeated_words)
            done.append((doc_id, *counts, failed, kept))
            if len(done) == 10_000:
                yield report(done)
                done = []
        yield report(done)

    schema = ", ".join(f"{f.name} {'boolean' if f.type == pa.bool_() else 'bigint'}" for f in REPORT)
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def report(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(REPORT)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, REPORT)], schema=REPORT)
