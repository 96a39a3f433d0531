"""Shared beginnings of conversations, as a trie whose nodes are sequences of turns.

Agents and templates start many conversations alike.  The trie tells how many
conversations share each beginning and how much text a cache of beginnings
would save.

Distinct conversations are sorted, so that those with a common beginning are
neighbours.  In a sorted block, each pair of neighbours is an edge whose depth
is the number of turns they share.  Edges join their ends in descending depth
(union-find), and every group that exists at a depth is a node.  Nodes on the
path to a block's first or last conversation may go on in the next block.  All
other nodes are finished; what they add to those two paths is carried along as
a few sums.  The carried paths of all blocks are again sorted conversations, and
the same step runs on them until one block is left.

Turns are ordered by number, nulls first, then by role, then by text (its first
characters, then its digest).  A null role or text counts as empty.  Rows without a
conversation id belong to no conversation and are left out.  Repeated rows are
repeated turns.  A table without conversations has no nodes.  A conversation's turns travel
as 16 bytes each, so one conversation must fit in a row, without its texts.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import accumulate, batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.stored import stored

KEY = 16
#: Conversations that one step of a task works on at a time.
BLOCK = 4096
#: Conversation ids that are joined to one string before equal conversations meet.
IDS = 512
NO_ENDS = hashlib.sha256(b"").hexdigest()

SUMS = "conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"
PATH = f"struct<turns binary, sizes array<int>, parts array<struct<depth int, {SUMS}>>>"
LEVEL = f"depth bigint, {SUMS}, parent_conv_id bigint, key binary, parent_key binary, path {PATH}"

SUM_FIELDS = [(n, pa.int64()) for n in ("conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")]
SUM_FIELDS += [("ends_sha256", pa.string())]
PATH_TYPE = pa.struct(
    [("turns", pa.binary()), ("sizes", pa.list_(pa.int32()))]
    + [("parts", pa.list_(pa.struct([("depth", pa.int32()), *SUM_FIELDS])))]
)
LEVEL_SCHEMA = pa.schema(
    [("depth", pa.int64()), *SUM_FIELDS, ("parent_conv_id", pa.int64())]
    + [("key", pa.binary()), ("parent_key", pa.binary()), ("path", PATH_TYPE)]
)


def turn_sequences(turns: DataFrame) -> DataFrame:
    """(conv_id, turns): per conversation the digest and length of each turn, in order."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    turn = F.struct(
        "turn", role.alias("role"), F.substring(text, 1, 40).alias("start"), digest.alias("key"), F.length(text).alias("size")
    )
    ordered = F.sort_array(F.collect_list(turn))
    return (
        turns.where("conv_id is not null")
        .groupBy("conv_id")
        .agg(F.transform(ordered, lambda t: F.struct(t["key"].alias("key"), t["size"].alias("size"))).alias("turns"))
    )


class Node:
    """Sums over the conversations that start with one sequence of turns."""

    __slots__ = ("conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256", "depth", "key", "below")

    def __init__(self) -> None:
        self.conv_id = self.ends_sha256 = self.depth = self.key = None
        self.n_convs = self.n_children = self.n_leaves = self.saved_tokens = 0
        self.below: list[Node] = []

    def add(self, conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256=None) -> None:
        if conv_id is not None:
            self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n_convs += n_convs
        self.n_children += n_children
        self.n_leaves += n_leaves
        self.saved_tokens += saved_tokens
        self.ends_sha256 = self.ends_sha256 or ends_sha256

    def add_child(self, child: Node) -> None:
        self.add(child.conv_id, child.n_convs, 1, child.n_leaves, child.saved_tokens)
        self.below.append(child)

    def merge(self, other: Node) -> None:
        self.add(*other.sums().values())
        self.below += other.below

    def finish(self, depth: int, size: int, key: bytes | None) -> None:
        self.depth, self.key = depth, key
        self.n_leaves = self.n_leaves or 1
        self.saved_tokens += (self.n_convs - 1) * size

    def sums(self) -> dict:
        return {name: getattr(self, name) for name, _ in SUM_FIELDS}

    def row(self, parent_conv_id: int | None = None, parent_key: bytes | None = None) -> dict:
        place = {"depth": self.depth, "key": self.key, "parent_conv_id": parent_conv_id, "parent_key": parent_key}
        return self.sums() | place | {"ends_sha256": self.ends_sha256 or NO_ENDS}


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two conversations have in common from their start."""
    most = min(len(a), len(b))
    return next((i for i in range(0, most, KEY) if a[i : i + KEY] != b[i : i + KEY]), most) // KEY


def grow(paths: list[dict], last: bool, named: bool) -> Iterator[dict]:
    """The finished nodes of one sorted block, and the two paths that may go on in other blocks.

    With ``last`` there are no other blocks and every node is finished.
    ``named`` nodes carry a key, by which children finished earlier find them.
    """
    final = len(paths) - 1
    group = list(range(len(paths)))

    def find(i: int) -> int:
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    @cache
    def keys(i: int) -> list[bytes]:
        turns = paths[i]["turns"]
        steps = (turns[k : k + KEY] for k in range(0, len(turns), KEY))
        return list(accumulate(steps, lambda key, turn: hashlib.md5(key + turn).digest(), initial=b""))

    starts, parts, edges = defaultdict(list), defaultdict(list), defaultdict(list)
    for i, path in enumerate(paths):
        starts[len(path["sizes"])].append(i)
        for part in path["parts"]:
            parts[part["depth"]].append((i, part))
        if i:
            edges[shared_turns(paths[i - 1]["turns"], path["turns"])].append(i)

    carried = {0: [], final: []}
    nodes: dict[int, Node | None] = {}
    for depth in range(max(starts), -1, -1):
        deeper, nodes = nodes, {}
        for i, child in deeper.items():
            nodes[i] = Node()
            if child:
                nodes[i].add_child(child)
        for i in starts[depth]:
            nodes[i] = Node()
        for i, part in parts[depth]:
            nodes[find(i)].add(*(part[name] for name, _ in SUM_FIELDS))
        for i in edges[depth]:
            left, right = find(i - 1), find(i)
            group[right] = left
            nodes[left].merge(nodes.pop(right))
        unfinished = () if last else (find(0), find(final))
        for i, node in nodes.items():
            if i in unfinished:
                if node.n_convs:
                    carried[0 if i == find(0) else final].append({"depth": depth, **node.sums()})
                yield from (child.row(parent_key=keys(i)[depth]) for child in node.below)
                nodes[i] = None
            else:
                yield from (child.row(parent_conv_id=node.conv_id) for child in node.below)
                node.below = []
                node.finish(depth, paths[i]["sizes"][depth - 1] if depth else 0, keys(i)[depth] if named else None)
    if last:
        yield nodes[0].row()
    else:
        yield from ({"path": {**paths[i], "parts": carried[i]}} for i in carried)


def whole_conversations(rows: Iterable[dict]) -> Iterator[dict]:
    """Sorted rows of equal conversations as one path each, with the digest of their ids."""
    for turns, copies in groupby(rows, key=lambda row: row["turns"]):
        node, ids, comma = Node(), hashlib.sha256(), b""
        for row in copies:
            node.add(row["conv_id"], row["n_convs"], 0, 0, 0)
            ids.update(comma + row["ids"].encode())
            comma = b","
        node.ends_sha256 = ids.hexdigest()
        yield {"turns": turns, "sizes": row["sizes"], "parts": [{"depth": len(row["sizes"]), **node.sums()}]}


def grow_blocks(read: Callable[[Iterable[dict]], Iterable[dict]], block: int, last: bool, named: bool):
    """The function that turns sorted partitions of paths into nodes and carried paths."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = read(row for batch in batches for row in batch.to_pylist())
        # only the last step may see all paths of the table at once, as it has few
        blocks = filter(None, [list(paths)]) if last else map(list, batched(paths, block))
        for part in blocks:
            for rows in batched(grow(part, last, named), 10_000):
                yield pa.RecordBatch.from_pylist(list(rows), schema=LEVEL_SCHEMA)

    return run


def prefix_trie(conversations: DataFrame, block: int = BLOCK) -> DataFrame:
    """One row per distinct beginning of ``conversations`` (conv_id, turns as ``turn_sequences`` gives them).

    ``conv_id`` is the smallest conversation that starts so, ``parent_conv_id``
    that of the beginning one turn shorter.  ``ends_sha256`` is the digest of
    the ids of the conversations that end there, ascending and joined by commas.
    ``saved_tokens`` counts the code points that conversations share with earlier ones, in
    this node and all below it.  The root is the beginning without turns.

    A task works on ``block`` conversations at a time and carries two of them on.
    """
    if block < 8:
        raise ValueError("blocks of fewer than 8 conversations carry most of them on")
    path = F.unhex(F.array_join(F.transform("turns", lambda t: t["key"]), ""))
    copies = (
        conversations.select("conv_id", path.alias("turns"), F.col("turns.size").alias("sizes"))
        .groupBy("turns", "sizes", F.expr(f"conv_id div {IDS}").alias("ids_from"))
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.count("*").alias("n_convs"),
            F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"),
        )
        .transform(stored)
    )
    levels = [
        copies.repartitionByRange("turns")
        .sortWithinPartitions("turns", "ids_from")
        .mapInArrow(grow_blocks(whole_conversations, block, last=False, named=False), LEVEL)
        .transform(stored)
    ]
    last = False
    while not last:
        paths = levels[-1].where("path is not null").select("path.*")
        steps = -(-paths.count() // block)
        last = steps <= 1
        levels.append(
            paths.repartitionByRange(max(steps, 1), "turns")
            .sortWithinPartitions("turns")
            .mapInArrow(grow_blocks(iter, block, last, named=True), LEVEL)
            .transform(stored)
        )
    nodes = levels[0]
    for level in levels[1:]:
        nodes = nodes.unionByName(level)
    return with_parents(nodes.where("path is null").drop("path"))


def with_parents(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the conversation of each parent, also where it was finished in a later step."""
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    later = nodes.where("key is not null").select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent"))
    found = nodes.where("parent_key is not null").join(later, "parent_key").withColumn("parent_conv_id", F.col("parent"))
    return nodes.where("parent_key is null").select(columns).unionByName(found.select(columns))
