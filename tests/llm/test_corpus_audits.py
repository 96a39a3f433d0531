"""Filter audit, rule cascade and conversation trie against brute force.

All texts and chat turns are made up for these tests.
"""

import hashlib
import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from cartwheel.llm import filter_audit, prefix_trie, rule_cascade

ODD = [None, "", " \t\n", "a", "é" * 300, "X " * 60, "ab cd " * 900, "50% off | now", "one two\n" * 30]


@pytest.fixture(scope="module")
def texts():
    chance = random.Random(11)
    words = "the of river Stone walks UNDER light paper # green quietly 7 again".split()
    plain = [" ".join(chance.choices(words[: chance.randrange(3, 13)], k=chance.randrange(120))) for _ in range(40)]
    return plain + plain[:9] + plain[:3] + ODD + ODD


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_lattice_edges_carry_every_order():
    for n in range(1, 6):
        for state, bit, orders in filter_audit.lattice_edges(n):
            paths = itertools.permutations(range(n))
            assert orders == sum(
                sum(1 << f for f in path[: path.index(bit.bit_length() - 1)]) == state for path in paths
            )


def test_audit_replays_every_order(spark, texts):
    chance = random.Random(5)
    rows = [(i if i % 13 else None, t, chance.choice(["web", "news", None]), "x") for i, t in enumerate(texts)]
    labels = [(i, chance.choice([0, 1, None]), chance.randrange(2)) for i in range(0, len(texts), 2)]
    labels += labels[:5]  # delivered twice
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, part string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = filter_audit.audit_text_filters(docs, marks).collect()

    first, good, toxic = {}, {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    for i, text, *_ in rows:
        if i is not None:
            first.setdefault(text or "", i)
    parts = defaultdict(list)
    for i, text, source, _ in rows:
        text, words = text or "", words_of(text)
        fails = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": i is not None and first[text] < i,
        }
        parts[source or ""].append(({f for f in fails if fails[f]}, i in good, i in toxic))
    expected, shapley = {}, Counter()
    for part, docs in parts.items():
        for order in itertools.permutations("ABCDE"):
            left, gone = docs, []
            for step, f in enumerate(order, 1):
                removed = [d for d in left if f in d[0]]
                again = sum(f in d[0] for d in gone)
                left, gone = [d for d in left if f not in d[0]], gone + removed
                shapley[part, f] += len(removed)
                only = sum(d[0] == {f} for d in docs)
                lost = (sum(d[1] for d in removed), sum(d[2] for d in removed))
                expected[part, "".join(order), step] = (len(left), len(removed), again, only, *lost)
    assert len(got) == len(expected) == 3 * 600
    for part, order, step, *numbers in got:
        assert tuple(numbers) == (*expected[part, order, step], shapley[part, order[step - 1]])


def test_audit_of_nothing_and_of_too_many_filters(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_text_filters(docs, labels).count() == 0
    with pytest.raises(ValueError):
        filter_audit.audit_orders(docs, "ABCDEFGHI", {})


def repeated_words(words):
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    count = Counter(runs)
    return len({i + k for i, run in enumerate(runs) if count[run] > 1 for k in range(8)})


def test_rules_give_counts_and_the_same_verdict_in_any_order(spark, texts):
    docs = spark.createDataFrame([(i, t, True) for i, t in enumerate(texts)], "doc_id long, text string, kept boolean")
    got = {r.doc_id: r for r in rule_cascade.judge_texts(docs.repartition(3)).collect()}
    reverse = rule_cascade.judge_texts(docs.coalesce(1), rules=rule_cascade.RULES[::-1], sample=2).collect()
    assert len(got) == len(texts) and all(got[r.doc_id] == r for r in reverse)
    for i, text in enumerate(texts):
        words, lines = words_of(text), [line for line in (text or "").split("\n") if words_of(line)]
        failed = len(words) < 20 or 100 * repeated_words(words) > 30 * len(words)
        counts = (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")))
        assert got[i][1:7] == (*counts, len(lines) - len(set(lines)), repeated_words(words), failed)
        every = [rule(rule_cascade.Text(text)) for rule in rule_cascade.RULES]
        assert got[i].kept == (not failed and not any(every))
    assert rule_cascade.judge_texts(docs.limit(0)).count() == 0


def test_rules_run_by_rejections_per_second():
    # rule 0 is slow; rule 2 repeats what rule 1 rejects; rule 3 rejects nothing
    rejected = np.array([[1, 1, 1, 0], [1, 1, 1, 0], [1, 0, 0, 0], [0, 0, 0, 0]], bool)
    assert rule_cascade.cascade_order(rejected, np.array([9.0, 1.0, 1.5, 0.1])) == [1, 0, 3, 2]


def brute_trie(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
            if d:
                children[turns[: d - 1]].add(turns[:d])

    def below(node):
        return [node] + [n for child in children[node] for n in below(child)]

    for node, ids in members.items():
        ends = ",".join(map(str, sorted(c for c in ids if conversations[c] == node)))
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below(node) if n)
        leaves = sum(not children[n] for n in below(node))
        parent = min(members[node[:-1]]) if node else None
        numbers = (len(ids), len(children[node]), leaves, saved)
        yield (min(ids), len(node), parent, *numbers, hashlib.sha256(ends.encode()).hexdigest())


@pytest.mark.parametrize("block", [8, 4096])
def test_trie_counts_every_shared_beginning(spark, block):
    chance = random.Random(block)
    turn = [("user", "a"), ("user", "bb"), ("assistant", "a"), ("", ""), ("user", "été")]
    conversations = {c: tuple(chance.choices(turn[: 1 + c % 5], k=chance.randrange(7))) for c in range(-20, 100)}
    conversations |= {c: tuple(turn[:3]) for c in range(500, 1700, 3)}  # many equal ones
    conversations[9] = tuple(turn * 12)
    rows = [(c, t, role or None, text or None, 0) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rows += [(None, 0, "user", "without a conversation", 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    sequences = prefix_trie.turn_sequences(turns)
    # conversations without turns are beginnings too
    sequences = ids.join(sequences, "conv_id", "left").selectExpr("conv_id", "coalesce(turns, array()) AS turns")
    got = [tuple(r) for r in prefix_trie.prefix_trie(sequences.repartition(5), block=block).collect()]
    assert sorted(got, key=str) == sorted(brute_trie(conversations), key=str)


def test_trie_of_nothing_and_of_equal_turn_numbers(spark):
    schema = "conv_id long, turn long, role string, text string"
    empty = prefix_trie.turn_sequences(spark.createDataFrame([], schema))
    assert prefix_trie.prefix_trie(empty).count() == 0
    tied = [(1, 0, "user", "b"), (1, 0, "user", "a"), (1, None, "user", "c"), (2, 0, "user", "c"), (2, 1, "user", "a")]
    nodes = prefix_trie.prefix_trie(prefix_trie.turn_sequences(spark.createDataFrame(tied, schema))).collect()
    assert sorted((n.depth, n.n_convs) for n in nodes) == [(0, 2), (1, 2), (2, 2), (3, 1)]
