"""Repair the structure of chat conversations at the least cost.

A sound conversation holds an optional system turn and then pairs of a user and an
assistant turn, or nothing at all. Every turn is kept, given another role or
deleted, and empty turns can be inserted; blank and repeated turns have to go. The
cheapest edits are found with the Viterbi algorithm over the four states that a
conversation can be in.

The search runs backwards over chunks of turns, all at once. A chunk can't know
what the turns behind it cost, so it starts from speculative cost vectors: first
from the one that ends a conversation, then from each other one that can occur. A
later run stops as soon as its vector differs from the first run's only by a
constant, which is mostly after a few turns. Stitching the chunks is then one look-up
each, and the edits are traced forwards along the stitched costs.

Turns are ordered by turn (null first), then role and text. A null role or text is
empty. Rows without a conversation id form one conversation. A turn that repeats
exactly is deleted but for its first copy. An empty table gives an empty result, and
other columns are ignored. One task at a time sees the turns of a conversation in
order, a chunk of them in memory, however long the conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.llm.frames import small_batches

RELABEL, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

#: A chunk holds up to 2^CHUNK_BITS turns.
CHUNK_BITS = 12

SPACES = " \t\n\x0b\x0c\r"

# States: at the start, after the system turn, after a user turn, after an assistant turn.
_NEXT = (2, 2, 3, 2)
_ROLE = " sua"
_FULL_NAMES = {"u": "user", "a": "assistant"}

Costs = tuple[int, int, int, int]


def _with_insertions(costs: list[int]) -> Costs:
    for _ in range(3):
        costs = [min(c, INSERT + costs[_NEXT[q]]) for q, c in enumerate(costs)]
    return tuple(costs)


#: What it costs to end a conversation from each state.
END = _with_insertions([0, 99, 99, 0])


def _choices(role: str, fault: str, state: int) -> Iterator[tuple[str, int, int]]:
    """(edit, cost, next state) of what can be done with a turn, in the order of the edits' initials."""
    yield "D", DELETE, state
    if fault in "bd":
        return
    extra = TRUNCATED if fault == "t" else 0
    if role == _ROLE[_NEXT[state]]:
        yield "K", extra, _NEXT[state]
    elif role == "s" and state == 0:
        yield "K", extra, 1
    yield "R", extra + RELABEL, _NEXT[state]


@cache
def _before(role: str, fault: str, after: Costs) -> tuple[Costs, int]:
    """The cost vector before a turn, less its smallest value, and that value."""
    costs = _with_insertions([min(c + after[to] for _, c, to in _choices(role, fault, q)) for q in range(4)])
    least = min(costs)
    return tuple(c - least for c in costs), least


def _all_vectors() -> list[Costs]:
    """Every vector that can occur, with END first. They are few, as any state can be mended at a small cost."""
    found = [END]
    for vector in found:
        nexts = {_before(role, fault, vector)[0] for role in "suax" for fault in "-tbd"}
        found += sorted(nexts - set(found))
    return found


VECTORS = _all_vectors()
_NUMBER = {v: i for i, v in enumerate(VECTORS)}


def _backwards(roles: str, faults: str, after: Costs) -> Iterator[tuple[Costs, int]]:
    for turn in zip(reversed(roles), reversed(faults)):
        after, cost = _before(*turn, after)
        yield after, cost


def chunk_vectors(roles: str, faults: str) -> list[int]:
    """For each of VECTORS behind a chunk, the number of the vector before it."""
    first = [v for v, _ in _backwards(roles, faults, END)]
    found = [_NUMBER[first[-1]]]
    for vector in VECTORS[1:]:
        for (now, _), then in zip(_backwards(roles, faults, vector), first):
            if now == then:  # from here on both runs are the same but for a constant
                now = first[-1]
                break
        found.append(_NUMBER[now])
    return found


def trace(roles: str, faults: str, after: Costs, state: int, last: bool) -> tuple[str, str, int, int]:
    """The cheapest edits of a chunk, of equal ones the first in alphabet: edits, roles they give, their cost, end state."""
    ahead = [(after, 0), *_backwards(roles, faults, after)][::-1]
    edits, given, cost = [], [], 0
    for i, turn in enumerate(zip(roles, faults)):
        (here, least), behind = ahead[i], ahead[i + 1][0]
        while True:
            fits = [c for c in _choices(*turn, state) if c[1] + behind[c[2]] - least == here[state]]
            insertion = INSERT + here[_NEXT[state]] == here[state]
            if fits and (fits[0][0] == "D" or not insertion):
                break
            state, cost = _NEXT[state], cost + INSERT
            edits.append("I")
            given.append(_ROLE[state])
        edit, paid, state = fits[0]
        edits.append(edit)
        given.append("-" if edit == "D" else _ROLE[state])
        cost += paid
    while last and END[state]:
        state, cost = _NEXT[state], cost + INSERT
        edits.append("I")
        given.append(_ROLE[state])
    return "".join(edits), "".join(given), cost, state


def _map_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        maps = [chunk_vectors(*pair) for pair in zip(batch["roles"].to_pylist(), batch["faults"].to_pylist())]
        yield batch.append_column("vectors", pa.array(maps, pa.list_(pa.int32())))


def _stitch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks come from the last to the first of each conversation; each gets the number of the vector behind it."""
    conv, behind = object(), 0
    for batch in batches:
        found, last = [], []
        for key, vectors in zip(batch["conv_id"].to_pylist(), batch["vectors"].to_pylist()):
            last.append(key != conv)
            conv, behind = key, 0 if key != conv else behind
            found.append(behind)
            behind = vectors[behind]
        rest = batch.drop_columns(["vectors"])
        yield rest.append_column("behind", pa.array(found, pa.int32())).append_column("last", pa.array(last, pa.bool_()))


_EDIT = pa.struct([("at", pa.int64()), ("nr", pa.int32()), ("edit", pa.string()), ("role", pa.string())])
_TRACED = pa.schema([
    ("conv_id", pa.int64()), ("chunk", pa.int64()), ("audit", pa.string()), ("cost", pa.int64()), ("illegal", pa.int64()),
    ("edits", pa.list_(_EDIT)),
])


def _trace_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks come from the first to the last of each conversation."""
    conv, state, left = object(), 0, ""
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if row["conv_id"] != conv:
                conv, state, left = row["conv_id"], 0, ""
            roles = row["roles"]
            audit, given, cost, state = trace(roles, row["faults"], VECTORS[row["behind"]], state, row["last"])
            around = left + roles
            illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(around, around[1:])))
            left, at, edits = roles[-1], row["first"], []
            for nr, (edit, role) in enumerate(zip(audit, given)):
                edits.append({"at": at, "nr": nr, "edit": edit, "role": _FULL_NAMES.get(role)})
                at += edit != "I"
            out.append({"conv_id": conv, "chunk": row["chunk"], "audit": audit, "cost": cost, "illegal": illegal, "edits": edits})
        yield pa.RecordBatch.from_pylist(out, _TRACED)


def ordered_turns(rows: DataFrame) -> DataFrame:
    """conv_id, turn, role and text of all rows with ``at``, which grows along each conversation without gaps in a partition.

    The range sort may cut a conversation anywhere, even among equal rows, so none has to fit into a task.
    """
    small_batches(rows.sparkSession)
    filled = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]
    turns = rows.select("conv_id", "turn", *filled).withColumn("_copy", F.monotonically_increasing_id())
    placed = turns.orderBy("conv_id", F.col("turn").asc_nulls_first(), "role", "text", "_copy").drop("_copy")
    return placed.withColumn("at", F.monotonically_increasing_id()).checkpoint()


def marked_turns(turns: DataFrame) -> DataFrame:
    """The rows of :func:`ordered_turns` without their texts, with each role's initial and the turn's first fault.

    Faults are b (blank), d (role and text seen earlier in the conversation), t (truncated: no end mark) or -.
    """
    same = F.md5(F.concat(F.length("role").cast("string"), F.lit(" "), "role", "text"))
    first = turns.groupBy("conv_id", same.alias("same")).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("is_first"))
    initial = F.substring("role", 1, 1)
    end = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    marks = turns.select("conv_id", "turn", "at", F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("role"), end.alias("end"))
    fault = F.when(F.col("end") == "", "b").when(F.col("is_first").isNull(), "d").when(~F.col("end").isin(".", "!", "?"), "t").otherwise("-")
    return marks.join(first, "at", "left").select("conv_id", "turn", "at", "role", fault.alias("fault"))


def _repair_chunks(marks: DataFrame) -> DataFrame:
    chunk = F.shiftright("at", CHUNK_BITS).alias("chunk")
    listed = F.sort_array(F.collect_list(F.struct("at", "role", "fault")))
    chunks = marks.groupBy("conv_id", chunk).agg(listed.alias("t")).select(
        "conv_id", "chunk", F.col("t")[0]["at"].alias("first"), F.array_join("t.role", "").alias("roles"), F.array_join("t.fault", "").alias("faults"),
    )
    kind = "conv_id bigint, chunk bigint, first bigint, roles string, faults string"
    mapped = chunks.mapInArrow(_map_chunks, f"{kind}, vectors array<int>")
    backwards = mapped.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("chunk"))
    stitched = backwards.mapInArrow(_stitch, f"{kind}, behind int, last boolean").sortWithinPartitions("conv_id", "chunk")
    return stitched.mapInArrow(
        _trace_chunks,
        "conv_id bigint, chunk bigint, audit string, cost bigint, illegal bigint, edits array<struct<at: bigint, nr: int, edit: string, role: string>>",
    )


def _repaired(turns: DataFrame, chunks: DataFrame) -> DataFrame:
    edits = chunks.select("conv_id", F.explode("edits").alias("e")).select("conv_id", "e.*").where("edit <> 'D'")
    olds = turns.select("at", F.col("role").alias("old_role"), "text")
    inserted = F.col("edit") == "I"
    return edits.join(olds, "at", "left").select(
        "conv_id", "at", "nr", "edit",
        F.when(F.col("edit") == "K", F.col("old_role")).otherwise(F.col("role")).alias("role"),
        F.when(inserted, "").otherwise(F.col("text")).alias("text"),
    )


def repair_conversations(rows: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, ``at`` and ``nr`` (which order them), edit (K, R or I), role and text."""
    turns = ordered_turns(rows)
    return _repaired(turns, _repair_chunks(marked_turns(turns)))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, digest = object(), None
    for batch in batches:
        done = []
        for key, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
            if digest is None or key != conv:
                if digest:
                    done.append((conv, digest.hexdigest()))
                conv, digest = key, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.int64()), pa.array([d for _, d in done], pa.string())], ["conv_id", "sha"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([conv], pa.int64()), pa.array([digest.hexdigest()])], ["conv_id", "sha"])


def repair_report(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, the cost and list of the edits, and a digest of the repaired turns.

    ``conversations`` may name more conversations (conv_id) to report on, also without any turns.
    """
    turns = ordered_turns(rows)
    marks = marked_turns(turns)
    chunks = _repair_chunks(marks).checkpoint()
    known = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    faults = [F.count_if(F.col("fault") == name[0]).alias(name) for name in ("blank", "duplicate", "truncated")]
    counts = marks.groupBy("conv_id").agg(F.coalesce(known, F.lit(0)).cast("bigint").alias("gaps"), *faults)
    pieces = F.sort_array(F.collect_list(F.struct("chunk", "audit")))
    edits = chunks.groupBy("conv_id").agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"), F.array_join(pieces["audit"], "").alias("audit"))
    kept = _repaired(turns, chunks).repartition("conv_id").sortWithinPartitions("conv_id", "at", "nr")
    digests = kept.select("conv_id", "role", "text").mapInArrow(_digest, "conv_id bigint, repaired_sha256 string")
    parts = [counts, edits, digests, *([conversations.select("conv_id")] if conversations is not None else [])]
    merged = parts[0]
    for part in parts[1:]:  # grouping joins them also where the id is null
        merged = merged.unionByName(part, allowMissingColumns=True)
    numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return merged.groupBy("conv_id").agg(
        *[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in numbers],
        F.coalesce(F.max("audit"), F.lit("")).alias("audit"),
        F.coalesce(F.max("repaired_sha256"), F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"),
    )
