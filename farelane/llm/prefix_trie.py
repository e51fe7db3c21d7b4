"""The trie of conversation prefixes: which conversations begin alike, and what that could save.

A node stands for a distinct sequence of first turns (role and text); the root for
none. The trie is built as a burst trie. Each conversation is a path of turn ids, cut
where it goes on alone: at the first turn that no other conversation has in that
place. Equal paths are counted together. The distinct paths lie in containers, at
first all in one below the root. A container with too many of them bursts: its common
start becomes nodes, and the next turn's id deals its paths out to new containers.
The containers left are sorted and each swept into nodes; sums over containers give
the nodes above them. The lone rest of a conversation needs no trie.

Turns are ordered by turn (null first), then role and text; a null role or text is
empty. Rows without a conversation id are left out, as are other columns. Rows that
repeat are turns of their own. Tables without any conversation give an empty result.
A task holds one container: up to MAX_PATHS paths of turns that at least two
conversations share, at some 50 bytes a turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelane.llm.turn_repair import ordered_turns

MAX_PATHS = 1000

_PLACE_BITS = 33

_FOUND = "key string, conv_id bigint, depth int, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, head array<string>, words array<bigint>"
_NAMES = [c.split()[0] for c in _FOUND.split(", ")]


def turn_paths(rows: DataFrame) -> DataFrame:
    """(conv_id, pos, turn, words): each turn's place from 1, a digest of its role and text, and its number of words."""
    turns = ordered_turns(rows.where("conv_id is not null"))
    part = F.shiftright("at", _PLACE_BITS)
    # A long conversation may span partitions of the sort: each of them adds its count to the places behind.
    parts = turns.groupBy("conv_id", part.alias("part")).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("conv_id", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"), "first")
    words = F.size(F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")).cast("bigint")
    turn = F.md5(F.concat(F.length("role").cast("string"), F.lit(" "), "role", "text"))
    own = turns.select("conv_id", part.alias("part"), "at", turn.alias("turn"), words.alias("words"))
    return own.join(parts, ["conv_id", "part"]).select("conv_id", (F.col("at") - F.col("first") + F.col("before") + 1).alias("pos"), "turn", "words")


def _key(turns: Column) -> Column:
    """The name of the node that a path of turns leads to."""
    return F.md5(F.array_join(turns, ""))


def burst(paths: DataFrame, max_paths: int = MAX_PATHS) -> DataFrame:
    """Distinct ``turns`` with ``depth``, the number of turns that lead to the container of each."""
    paths = paths.withColumn("depth", F.lit(0)).checkpoint()
    head = F.slice("turns", 1, F.col("depth"))
    while True:
        loads = paths.groupBy(head.alias("head")).agg(F.count(F.lit(1)).alias("n"), F.min("turns").alias("lo"), F.max("turns").alias("hi"))
        differs = F.array_position(F.zip_with("lo", "hi", lambda a, b: ~a.eqNullSafe(b)), True)
        full = loads.where(F.col("n") > max_paths).select(_key(F.col("head")).alias("full"), differs.cast("int").alias("to")).checkpoint()
        if full.isEmpty():
            return paths
        # One row for each full container, so there are fewer of them than paths / max_paths.
        moved = paths.withColumn("full", _key(head)).join(full, "full", "left").drop("full")
        paths = moved.withColumn("depth", F.coalesce(F.least("to", F.size("turns")), "depth")).drop("to").checkpoint()


class _Node:
    __slots__ = ("depth", "parent", "words", "key", "conv_id", "n_convs", "children", "leaves", "saved")

    def __init__(self, depth: int, parent: "_Node | None", words: int):
        self.depth, self.parent, self.words = depth, parent, words
        self.key, self.conv_id, self.n_convs, self.children, self.leaves, self.saved = None, None, 0, 0, 0, 0

    def add(self, conv_id: int, n_convs: int, children: int, leaves: int, saved: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n_convs += n_convs
        self.children += children
        self.leaves += leaves
        self.saved += saved


def sweep(paths: list[dict]) -> list[_Node]:
    """The nodes of one container, its top first, from its paths. The top's sums leave out its own turn."""
    paths.sort(key=lambda p: p["turns"])
    depth = paths[0]["depth"]
    nodes, seen = [_Node(depth, None, 0)], []
    open_nodes = nodes[:]

    def close(to: int) -> None:
        while len(open_nodes) > to:
            node = open_nodes.pop()
            node.leaves = node.leaves or 1
            node.saved += (node.n_convs - 1) * node.words
            open_nodes[-1].add(node.conv_id, node.n_convs, 1, node.leaves, node.saved)

    for path in paths:
        turns = path["turns"][depth:]
        shared = next((i for i, (a, b) in enumerate(zip(seen, turns)) if a != b), min(len(seen), len(turns)))
        close(shared + 1)
        for place in range(shared, len(turns)):
            open_nodes.append(_Node(depth + place + 1, open_nodes[-1], path["words"][depth + place]))
            nodes.append(open_nodes[-1])
        open_nodes[-1].key = path["key"]
        open_nodes[-1].add(path["conv_id"], path["n_convs"], path["n_alone"], path["n_alone"], 0)
        seen = turns
    close(1)
    return nodes


def _sweep_containers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def swept() -> list[dict]:
        top, *below = sweep(held)
        path, depth = held[0], held[0]["depth"]
        rows = [(top.key, top.conv_id, depth, None, top.n_convs, top.children, top.leaves, top.saved, path["turns"][:depth], path["words"][:depth])]
        rows += [(n.key, n.conv_id, n.depth, n.parent.conv_id, n.n_convs, n.children, n.leaves, n.saved, None, None) for n in below]
        return [dict(zip(_NAMES, row)) for row in rows]

    kinds = [pa.string(), pa.int64(), pa.int32(), *[pa.int64()] * 5, pa.list_(pa.string()), pa.list_(pa.int64())]
    schema, held = pa.schema(list(zip(_NAMES, kinds))), []
    for batch in batches:
        out = []
        for path in batch.to_pylist():
            if held and path["head"] != held[0]["head"]:
                out += swept()
                held = []
            held.append(path)
        yield pa.RecordBatch.from_pylist(out, schema)
    if held:
        yield pa.RecordBatch.from_pylist(swept(), schema)


def _upper_nodes(tops: DataFrame) -> DataFrame:
    """The containers' tops and all nodes above them, from sums over the containers below each."""
    keys = F.transform(F.sequence(F.lit(0), F.size("head")), lambda d: _key(F.slice("head", 1, d)))
    parts = tops.select("*", F.posexplode(keys).alias("d", "node"), keys.alias("keys"))
    at_top = F.col("d") == F.col("depth")
    nodes = parts.groupBy("node", F.col("d").alias("depth")).agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("n_leaves").alias("leaves"),
        F.sum("saved_tokens").alias("saved"), F.any_value(F.slice("keys", 1, F.col("d") + 1)).alias("above"),
        (F.sum(F.when(at_top, F.col("n_children")).otherwise(0)) + F.count_distinct(F.get("head", F.col("d")))).alias("n_children"),
        F.any_value(F.coalesce(F.get("words", F.col("d") - 1), F.lit(0))).alias("words"),
    ).checkpoint()
    own = nodes.select(
        F.explode("above").alias("node"), ((F.col("n_convs") - 1) * F.col("words")).alias("own"), F.when(F.col("n_children") == 0, 1).otherwise(0).alias("leaf")
    ).groupBy("node").agg(F.sum("own").alias("own"), F.sum("leaf").alias("leaf"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    whole = nodes.join(own, "node").withColumn("parent", F.get("above", F.col("depth") - 1))
    return whole.join(parents, "parent", "left").select(
        F.col("node").alias("key"), "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        (F.col("leaves") + F.col("leaf")).alias("n_leaves"), (F.col("saved") + F.col("own")).alias("saved_tokens"),
    )


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    key, digest = None, None
    for batch in batches:
        done = []
        for now, conv_id in zip(batch["key"].to_pylist(), batch["conv_id"].to_pylist()):
            if now != key:
                if digest:
                    done.append((key, digest.hexdigest()))
                key, digest = now, hashlib.sha256(str(conv_id).encode())
            else:
                digest.update(b",%d" % conv_id)
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.string()), pa.array([d for _, d in done], pa.string())], ["key", "ends"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([digest.hexdigest()])], ["key", "ends"])


def prefix_trie(rows: DataFrame, conversations: DataFrame | None = None, max_paths: int = MAX_PATHS) -> DataFrame:
    """One row per node, named by its depth and the smallest conversation id that begins with it.

    n_convs counts those conversations, n_children the node's children, n_leaves the
    childless nodes from it downwards; saved_tokens the words that need not be read
    again, from it downwards, if each node's last turn is read once. ends_sha256
    digests the ids of the conversations that end there. ``conversations`` may name
    more of them (conv_id), which have no turns.
    """
    turns = turn_paths(rows).checkpoint()
    alone = turns.groupBy("pos", "turn").agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("conv_id")).where("n = 1")
    alone = alone.groupBy("conv_id").agg(F.min("pos").alias("alone_from"))
    placed = turns.join(alone, "conv_id", "left")
    shared = placed.where("alone_from is null or pos < alone_from").groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("pos", "turn", "words"))).alias("t"))
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select("conv_id").where("conv_id is not null"))
    convs = ids.distinct().join(shared, "conv_id", "left").join(alone, "conv_id", "left")
    none = F.array().cast("array<string>")
    convs = convs.select(
        "conv_id", "alone_from", F.coalesce("t.turn", none).alias("turns"), F.coalesce("t.words", none.cast("array<bigint>")).alias("words"),
    ).withColumn("key", _key(F.col("turns"))).checkpoint()

    paths = convs.groupBy("key", "turns", "words").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.count("alone_from").alias("n_alone"))
    dealt = burst(paths, max_paths).withColumn("head", _key(F.slice("turns", 1, F.col("depth")))).repartition("head").sortWithinPartitions("head")
    found = dealt.mapInArrow(_sweep_containers, _FOUND).checkpoint()
    nodes = _upper_nodes(found.where("head is not null")).unionByName(found.where("head is null").drop("head", "words"))

    ending = convs.where("alone_from is null").select("key", "conv_id").repartition("key").sortWithinPartitions("key", "conv_id")
    nodes = nodes.join(ending.mapInArrow(_digest_ids, "key string, ends string"), "key", "left")
    # What follows on a conversation's shared turns is a line of nodes of its own.
    last = turns.groupBy("conv_id").agg(F.max("pos").alias("last"))
    begun = convs.where("alone_from is not null").select("conv_id", "alone_from", "key").join(nodes.select("key", F.col("conv_id").alias("top")), "key").join(last, "conv_id")
    rest = turns.select("conv_id", "pos").join(begun, "conv_id").where("pos >= alone_from")
    ends = F.col("pos") == F.col("last")
    lone = rest.select(
        "conv_id", F.col("pos").alias("depth"), F.when(F.col("pos") == F.col("alone_from"), F.col("top")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
        F.lit(1).alias("n_convs"), F.when(ends, 0).otherwise(1).alias("n_children"), F.lit(1).alias("n_leaves"), F.lit(0).alias("saved_tokens"),
        F.when(ends, F.sha2(F.col("conv_id").cast("string"), 256)).alias("ends"),
    )
    numbers = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
    return nodes.drop("key").unionByName(lone).select(
        *[F.col(c).cast("bigint").alias(c) for c in numbers], F.coalesce("ends", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")
    )
