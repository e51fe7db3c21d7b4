"""The repair of conversations against a plain search; all turns are made up for these tests."""

import hashlib
import random

from farelane.llm.turn_repair import VECTORS, chunk_vectors, repair_conversations, repair_report, trace

NEXT = {0: (2, "user"), 1: (2, "user"), 2: (3, "assistant"), 3: (2, "user")}


def slow_repair(rows):
    """(cost, edits, repaired turns) of ordered (role, text, fault) rows: the least of all ways to edit them."""
    ways = {0: (0, "", ())}

    def insert():
        for _ in range(4):
            for state, (cost, edits, out) in list(ways.items()):
                to, role = NEXT[state]
                ways[to] = min(ways.get(to, (float("inf"),)), (cost + 2, edits + "I", (*out, f"{role}:")), key=lambda w: w[:2])

    insert()
    for role, text, fault in rows:
        before, ways = ways, {}
        for state, (cost, edits, out) in before.items():
            to, wanted = NEXT[state]
            late, line = cost + (fault == "t"), f"{role}:{text}"
            moves = [(state, (cost + 3, edits + "D", out))]
            if fault not in "bd":
                moves.append((to, (late + 2, edits + "R", (*out, f"{wanted}:{text}"))))
                if role[:1] == wanted[0]:
                    moves.append((to, (late, edits + "K", (*out, line))))
                if role[:1] == "s" and state == 0:
                    moves.append((1, (late, edits + "K", (*out, line))))
            for end, way in moves:
                ways[end] = min(ways.get(end, (float("inf"),)), way, key=lambda w: w[:2])
        insert()
    return min((ways[s] for s in (0, 3) if s in ways), key=lambda w: w[:2])


def faults(rows):
    seen, out = set(), []
    for role, text in rows:
        words = text.strip(" \t\n\x0b\x0c\r")
        out.append("b" if not words else "d" if (role, text) in seen else "-" if words[-1] in ".!?" else "t")
        seen.add((role, text))
    return out


def test_chunks_are_stitched_to_the_cheapest_edits():
    pick = random.Random(3)
    for _ in range(3000):
        turns = [(pick.choice("suax"), pick.choice("---tbd")) for _ in range(pick.randint(1, 9))]
        cuts = sorted(pick.sample(range(1, len(turns)), pick.randint(0, min(2, len(turns) - 1))))
        chunks = [("".join(r for r, _ in c), "".join(f for _, f in c)) for c in (turns[a:b] for a, b in zip([0, *cuts], [*cuts, None]))]
        behind = [0]
        for chunk in reversed(chunks[1:]):
            behind.append(chunk_vectors(*chunk)[behind[-1]])
        cost, edits, state = 0, "", 0
        for i, (chunk, vector) in enumerate(zip(chunks, reversed(behind))):
            more, _, paid, state = trace(*chunk, VECTORS[vector], state, i == len(chunks) - 1)
            cost, edits = cost + paid, edits + more
        assert (cost, edits) == slow_repair([(r, "", f) for r, f in turns])[:2]


def test_long_and_odd_conversations(spark):
    """One conversation spans several chunks and partitions; others have no id, no turns or nulls."""
    pick = random.Random(5)
    texts = ["", " \n", "Yes.", "no", "Why?\n"]
    long = [(1, k, pick.choice(["system", "user", "assistant", "tool"]), pick.choice([*texts, f"{k}.", f"{k}!"])) for k in range(5000)]
    odd = [
        (None, None, "user", "Hi."), (None, 3, "assistant", "Hello."), (None, 3, "assistant", "Hello."),
        (2, 0, None, None), (3, 0, "system", "Be kind."), (4, 7, "assistant", "Late."), (4, 2, "user", "Early"),
    ]
    rows = spark.createDataFrame([(*r, "x", "y") for r in long + odd], "conv_id bigint, turn bigint, role string, text string, at string, chunk string")
    more = spark.createDataFrame([(5,), (None,)], "conv_id bigint")
    got = {r.conv_id: r for r in repair_report(rows.repartition(7), more).collect()}
    assert set(got) == {None, 1, 2, 3, 4, 5}
    for key, row in got.items():
        turns = sorted([(t is not None, t or 0, r or "", x or "") for c, t, r, x in long + odd if c == key])
        turns = [(r, x) for _, _, r, x in turns]
        found = faults(turns)
        cost, edits, out = slow_repair([(*t, f) for t, f in zip(turns, found)])
        assert (row.cost, row.audit) == (cost, edits)
        assert row.repaired_sha256 == hashlib.sha256("\n".join(out).encode()).hexdigest()
        assert (row.blank, row.duplicate, row.truncated) == tuple(found.count(f) for f in "bdt")
    assert (got[None].gaps, got[4].gaps, got[1].gaps, got[5].gaps) == (0, 4, 0, 0)
    assert (got[3].audit, got[4].audit, got[5].audit) == ("D", "KK", "")


def test_repaired_turns(spark):
    rows = [(1, 0, "user", "How are you?"), (1, 1, "user", "Fine."), (1, 2, "user", "Good to hear."), (2, 0, "tool", "")]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    got = [(r.conv_id, r.edit, r.role, r.text) for r in repair_conversations(table).orderBy("at", "nr").collect()]
    assert [g[1:] for g in got] == [("K", "user", "How are you?"), ("I", "assistant", ""), ("K", "user", "Fine."), ("R", "assistant", "Good to hear.")]
    assert repair_conversations(table.limit(0)).count() == repair_report(table.limit(0)).count() == 0
