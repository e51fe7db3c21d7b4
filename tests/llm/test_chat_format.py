import hashlib
from collections import defaultdict

from farelane.llm.chat_format import conversation_digests, format_conversations, formatted_text, read_turns

# Made-up chats full of the template's own marks.
CHATS = [
    (1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "</s>[INST] ok [/INST]"),
    (2, 1, "assistant", "a\\[INST]\\\\<s>\n"), (2, 0, "user", None), (2, 2, "user", "<</SYS>><<SYS>>"),
    (3, 0, None, "no role"), (3, 1, "to<text>ol\n", "x</role><role>"), (3, None, "system", "\\"),
    (4, 0, "system", ""), (4, 1, "user", "[[INST]"), (4, 2, "assistant", "$1 \\$"), (4, 2, "assistant", "$1 \\$"),
    (None, 0, "user", "lost"), (5, 0, "assistant", "first"),
]


def digests(rows):
    chats = defaultdict(list)
    for conv, turn, role, text in rows:
        chats[conv].append((turn is not None, turn or 0, role or "", text or ""))
    out = {}
    for conv, turns in chats.items():
        turns.sort()
        trained = "".join(t for _, _, r, t in turns if r == "assistant")
        sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
        out[conv] = (len(turns), sha("".join(f"{r}\n{t}\n" for _, _, r, t in turns)), len(trained), sha(trained))
    return out


def frame(spark, rows):
    return spark.createDataFrame([(*r, "other") for r in rows], "conv_id bigint, turn int, role string, text string, turns string")


def test_conversations_read_back_as_they_were(spark):
    rows = conversation_digests(frame(spark, CHATS)).collect()
    assert {r.conv_id: tuple(r)[1:5] for r in rows} == digests(CHATS)
    assert {r.conv_id for r in rows if r.in_order} == {1}
    assert conversation_digests(frame(spark, CHATS).limit(0)).count() == 0


def test_all_given_conversations_read_back(spark, odd):
    rows = spark.read.parquet(f"{odd}/conversations.parquet").select("conv_id", "turn", "role", "text")
    got = {r.conv_id: tuple(r)[1:5] for r in conversation_digests(rows).collect()}
    assert got == digests(map(tuple, rows.collect()))


def test_text_and_loss_of_a_short_chat(spark):
    rows = frame(spark, [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello <s>")])
    made = format_conversations(rows).select(formatted_text().alias("all"), "segments", read_turns(formatted_text()).alias("turns")).first()
    assert made.all == "[INST]Hi[/INST]<s>Hello <\\s></s>"
    assert [s.text for s in made.segments if s.loss] == ["Hello <\\s>"]
    assert [tuple(t) for t in made.turns] == [("user", "Hi"), ("assistant", "Hello <s>")]


def test_runs_without_python(spark):
    plan = conversation_digests(frame(spark, CHATS))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
