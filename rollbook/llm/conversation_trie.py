"""The prefix trie of conversations: which openings they share, and what sharing saves.

A turn is known by a digest of its role and text, a conversation by the digests of
its turns in a row, so texts are read once and never shuffled. Equal conversations
count as one path. Paths are dealt by range, so a shard holds neighbours in the
trie. Each shard numbers its turns by a dictionary and keeps the children of a node
as a ternary search tree, filled from the median path outwards so that it stays
balanced. A pass from the youngest node to the oldest adds up members, leaves and
savings.

Only openings of a shard's first and last path can go on in the next shard. These
boundary nodes are merged afterwards in path order, with one open path in memory.

A conversation's digests (32 bytes a turn) are held by one task, its texts are not.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import batched

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.common import stored

DIGEST = 32                 # hexadecimal digits that stand for a turn
TURNS_PER_SHARD = 100_000   # turns of distinct conversations held by one task
ROWS = 10_000               # nodes handed back at a time
COLUMNS = {"conv_id": "long", "depth": "long", "parent_conv_id": "long", "n_convs": "long",
           "n_children": "long", "n_leaves": "long", "saved_tokens": "long", "end_key": "string"}
PARTS = COLUMNS | {"chars": "long", "shard": "long", "last_shard": "long", "place": "long",
                   "node_key": "string", "parent_key": "string"}
SCHEMA = ", ".join(f"{c} {t}" for c, t in PARTS.items())


def turn_key(role: Column, text: Column) -> Column:
    """A digest of a turn; the length of the role keeps it apart from the text."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    whole = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    return F.substring(F.sha2(whole.cast("binary"), 256), 1, DIGEST)


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """(conv_id, turns) from rows (conv_id, turn, role, text).

    ``turns`` holds (key, chars) in order of ``turn``, null first; rows with the
    same number follow each other by role, then key. A null role or text counts as
    empty. Repeated rows are repeated turns. Rows without ``conv_id`` belong to no
    conversation. Other columns are not read.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    turn_key(F.col("role"), F.col("text")).alias("key"),
                    F.coalesce(F.length("text"), F.lit(0)).alias("chars"))
    return (conversations.where("conv_id is not null").select("conv_id", turn.alias("t"))
            .groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["key"], t["chars"])).alias("turns")))


def path(turns: Column) -> Column:
    """The keys of a sequence in a row, one string."""
    return F.array_join(F.transform(turns, lambda t: t["key"]), "")


def end_key(turns: Column) -> Column:
    """What ``prefix_nodes`` calls the node at which a sequence ends."""
    return F.sha2(path(turns), 256)


class Trie:
    """Paths of one shard. A node's children form a ternary search tree: ``down``
    leads to its root, ``less`` and ``more`` to children with other turns."""

    def __init__(self) -> None:
        self.turn, self.parent, self.depth, self.chars = [-1], [-1], [0], [0]
        self.down, self.less, self.more = [-1], [-1], [-1]
        self.members, self.first, self.end = [0], [math.inf], [None]

    def child(self, node: int, turn: int, chars: int) -> int:
        """The child of ``node`` for a turn, made if there is none."""
        link, at, found = self.down, node, self.down[node]
        while found >= 0 and self.turn[found] != turn:
            link, at = self.less if turn < self.turn[found] else self.more, found
            found = link[at]
        if found < 0:
            found = link[at] = len(self.turn)
            for column, value in ((self.turn, turn), (self.parent, node), (self.depth, self.depth[node] + 1),
                                  (self.chars, chars), (self.down, -1), (self.less, -1), (self.more, -1),
                                  (self.members, 0), (self.first, math.inf), (self.end, None)):
                column.append(value)
        return found

    def insert(self, turns: list[int], chars: list[int], members: int, first: int, end: str) -> None:
        node = 0
        for turn, n in zip(turns, chars):
            node = self.child(node, turn, n)
        self.members[node], self.first[node], self.end[node] = members, first, end


def median_first(n: int) -> Iterator[int]:
    """0 to n - 1, the middle before the middles of both halves, and so on."""
    spans = [(0, n)]
    for low, high in spans:
        if low < high:
            middle = (low + high) // 2
            yield middle
            spans += [(low, middle), (middle + 1, high)]


def shard_nodes(shard: int, rows: list[tuple]) -> Iterator[tuple]:
    """The nodes of one shard's rows (path, chars, members, first, end_key), as ``PARTS``.

    Nodes of the first and last path have a ``node_key`` and a ``place`` in path
    order; their sums leave out other such nodes. Nodes right below them name the
    parent by its key, since its smallest member may be in another shard.
    """
    rows.sort(key=lambda r: r[0])
    split = [[p[i:i + DIGEST] for i in range(0, len(p), DIGEST)] for p, *_ in rows]
    dictionary = {key: i for i, key in enumerate(sorted({key for keys in split for key in keys}))}
    trie = Trie()
    for i in median_first(len(rows)):
        trie.insert([dictionary[key] for key in split[i]], *rows[i][1:])

    names, places = {0: ""}, {0: 0}
    for keys in (split[0], split[-1]):
        node = 0
        for key in keys:
            above, node = node, trie.child(node, dictionary[key], 0)
            if node not in names:
                names[node] = hashlib.sha256((names[above] + key).encode()).hexdigest()[:DIGEST]
                places[node] = len(places)

    size = len(trie.turn)
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    for node in range(size - 1, 0, -1):
        above = trie.parent[node]
        trie.members[above] += trie.members[node]
        trie.first[above] = min(trie.first[above], trie.first[node])
        if node not in names:
            leaves[node] = leaves[node] or 1
            saved[node] += (trie.members[node] - 1) * trie.chars[node]
            children[above] += 1
            leaves[above] += leaves[node]
            saved[above] += saved[node]
    for node in range(size):
        above = trie.parent[node]
        yield (trie.first[node], trie.depth[node], None if above in names or node == 0 else trie.first[above],
               trie.members[node], children[node], leaves[node], saved[node], trie.end[node], trie.chars[node],
               shard, shard, places.get(node), names.get(node), names.get(above))


def merged_nodes(parts: Iterator[dict]) -> Iterator[dict]:
    """Boundary nodes in order of shard and place, merged where shards share them.
    Only the nodes of the path being read are held."""
    opened: list[dict] = []

    def closed() -> dict:
        node = opened.pop()
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["chars"]
        if opened:
            opened[-1]["n_leaves"] += node["n_leaves"]
            opened[-1]["saved_tokens"] += node["saved_tokens"]
        return node

    for part in parts:
        depth = part["depth"]
        if len(opened) > depth and opened[depth]["node_key"] == part["node_key"]:
            node = opened[depth]
            for column in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                node[column] += part[column]
            node["conv_id"] = min(node["conv_id"], part["conv_id"])
            node["end_key"] = node["end_key"] or part["end_key"]
            node["last_shard"] = part["shard"]
            continue
        while len(opened) > depth:
            yield closed()
        if opened:
            opened[-1]["n_children"] += 1
        opened.append(part)
    while opened:
        yield closed()


def _frames(rows: Iterator[tuple]) -> Iterator[pd.DataFrame]:
    kinds = {c: "Int64" if t == "long" else object for c, t in PARTS.items()}
    for some in batched(rows, ROWS):
        yield pd.DataFrame(some, columns=list(PARTS), dtype=object).astype(kinds)


def _build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows, shard = [], 0
    for batch in batches:
        rows += zip(batch["path"], batch["chars"], batch["members"], batch["first"], batch["end_key"])
        shard = int(batch["shard"].iloc[-1]) if len(batch) else shard
    if rows:
        yield from _frames(shard_nodes(shard, rows))


def _merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def parts() -> Iterator[dict]:
        for batch in batches:
            for row in batch.astype(object).where(batch.notna(), None).itertuples(index=False):
                yield {c: int(v) if v is not None and PARTS[c] == "long" else v for c, v in zip(PARTS, row)}

    yield from _frames(tuple(node[c] for c in PARTS) for node in merged_nodes(parts()))


def prefix_nodes(sequences: DataFrame, turns_per_shard: int = TURNS_PER_SHARD) -> DataFrame:
    """One row per distinct opening of the conversations in ``sequences`` (conv_id, turns).

    ``conv_id`` is the smallest member, ``depth`` the number of turns (0: the root,
    which every conversation passes, those without turns too), ``n_convs`` the
    members, ``n_leaves`` the childless nodes at or below the node, and
    ``saved_tokens`` the characters saved at or below it by keeping each shared turn
    once. ``end_key`` is set where a conversation ends (see ``end_key``). No
    conversations give no nodes.
    """
    paths = stored(sequences.select("conv_id", path(F.col("turns")).alias("path"),
                                    F.col("turns.chars").alias("chars"))
                   .groupBy("path").agg(F.any_value("chars").alias("chars"), F.count(F.lit(1)).alias("members"),
                                        F.min("conv_id").alias("first")), "trie-paths")
    turns = paths.agg(F.sum(F.size("chars"))).first()[0] or 0
    sharded = (paths.repartitionByRange(max(1, math.ceil(turns / turns_per_shard)), "path")
               .select("path", "chars", "members", "first", F.sha2("path", 256).alias("end_key"),
                       F.spark_partition_id().alias("shard")))
    nodes = stored(sharded.mapInPandas(_build, SCHEMA), "trie-nodes")
    edges = stored(nodes.where("place is not null").repartition(1).sortWithinPartitions("shard", "place")
                   .mapInPandas(_merge, SCHEMA), "trie-boundaries")
    # A boundary node is looked up in each of its shards, so the root is no hot key.
    known = edges.select(F.explode(F.sequence("shard", "last_shard")).alias("shard"),
                         F.col("node_key").alias("parent_key"), F.col("conv_id").alias("above"))
    inner = nodes.where("place is null")
    below = inner.where("parent_key is not null").unionByName(edges).join(known, ["shard", "parent_key"], "left")
    return (inner.where("parent_key is null").select(*COLUMNS)
            .unionByName(below.withColumn("parent_conv_id", F.col("above")).select(*COLUMNS)))
