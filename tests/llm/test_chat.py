"""Chat formatting: exact round trips and the loss mask. All turns are made up for the test."""

import hashlib

from particula.llm.chat import conversation_digests, format_conversations

NASTY = ["", "ok", "\\### Assistant: </turn> ok", "####", "###:\n", "</turn>\n", "<\\/turn>", "#\\#", "\\", "\\\\", ":\\", "é</turn", ">", "a\n\nb"]


def test_round_trip_and_mask(spark):
    conversations = {
        1: [("user", x) for x in NASTY] + [("assistant", x) for x in NASTY],
        2: [("assistant", x) for x in NASTY] + [("user", "left over")],
        3: [("user", "no reply")],
        4: [(role, "x" * 3000) for role in ("system", "user", "assistant") * 20],
        5: [(role, "t") for role in NASTY],
        6: [("", "")],
    }
    rows = [(c, i, role, text, 0) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rows = [r for r in rows if r[0] != 6] + [(6, None, None, None, 0)]
    turns = spark.createDataFrame(rows[::-1], "conv_id long, turn long, role string, text string, example int").repartition(3)
    examples = format_conversations(turns)
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    found = {r.conv_id: r for r in conversation_digests(examples).collect()}
    for c, said in conversations.items():
        replies = "".join(text for role, text in said if role == "assistant")
        r = found.pop(c)
        assert r.n_turns == len(said) and r.turns_sha256 == digest("".join(f"{a}\n{b}\n" for a, b in said))
        assert r.loss_chars == len(replies) and r.loss_sha256 == digest(replies)
    assert not found
    ends = {c: [i for i, (role, _) in enumerate(said) if role == "assistant" or i == len(said) - 1] for c, said in conversations.items()}
    assert examples.count() == sum(map(len, ends.values()))
    assert format_conversations(turns.limit(0)).count() == 0


def test_example_text(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi"), (1, 1, "assistant", "Yo")], "conv_id long, turn long, role string, text string")
    (r,) = format_conversations(turns).collect()
    assert r.text == "### user:\nHi</turn>\n### assistant:\nYo</turn>\n"
    assert r.text[r.loss_start : r.loss_start + r.loss_chars] == "Yo" and r.complete
