"""Chat formatting by prefix-target expansion.

Each assistant turn becomes one training example: all turns before it are context, and only its
own text is trainable. A turn is written as `### role:`, a line break, the text, and `</turn>`.
Control strings inside roles and texts get a backslash, so no text can open or close a turn, and
`read_turns` restores every text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, NAMED, CLOSE = "### ", ":\n", "</turn>\n"
#: Applied in this order when writing and undone in the opposite order when reading.
ESCAPES = (("\\", "\\\\"), ("</turn>", "<\\/turn>"), ("##", "#\\#"))
ROLE_ESCAPES = (*ESCAPES, (":", ":\\"))


def _replaced(text: Column, pairs) -> Column:
    for old, new in pairs:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def escape(text: Column, pairs=ESCAPES) -> Column:
    """Make a text safe to stand inside a turn."""
    return _replaced(text, pairs)


def unescape(text: Column, pairs=ESCAPES) -> Column:
    """The text that `escape` was given."""
    return _replaced(text, [(new, old) for old, new in reversed(pairs)])


def format_conversations(turns: DataFrame, *, trained_role: str = "assistant") -> DataFrame:
    """Expand conversations into one example per turn of `trained_role`.

    `turns` has `conv_id`, `turn`, `role` and `text`; other columns are ignored. Turns are ordered
    by `turn` (null first), ties by role and text. Repeated rows stay. A null role or text counts
    as empty. Turns after the last trained turn, or a conversation without one, give one more
    example that trains on nothing, so no turn is lost. An empty table gives an empty result.

    Returns `conv_id`, `example` (from 1), `text`, `loss_start` (code points before the trainable
    text), `loss_chars`, and `complete`: whether the example holds the whole conversation.
    """
    blank = F.lit("")
    rows = turns.select(
        "conv_id", F.struct("turn", F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text")).alias("row")
    )
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows")).select(
        "conv_id",
        F.transform("rows", lambda t: F.struct(
            F.concat(F.lit(OPEN), escape(t["role"], ROLE_ESCAPES), F.lit(NAMED)).alias("head"),
            escape(t["text"]).alias("body"),
            (t["role"] == trained_role).alias("trained"),
        )).alias("rows"),
    )
    last = F.size("rows")
    ends = F.filter(F.sequence(F.lit(1), last), lambda i: F.element_at("rows", i)["trained"] | (i == last))
    examples = whole.select("conv_id", "rows", F.posexplode(ends).alias("at", "end"))
    context = F.array_join(
        F.transform(F.slice("rows", 1, F.col("end") - 1), lambda t: F.concat(t["head"], t["body"], F.lit(CLOSE))), ""
    )
    reply = F.element_at("rows", F.col("end"))
    return examples.select(
        "conv_id", (F.col("at") + 1).cast("long").alias("example"), F.concat(context, reply["head"]).alias("before"),
        reply["body"].alias("body"), reply["trained"].alias("trained"), (F.col("end") == last).alias("complete"),
    ).select(
        "conv_id", "example", F.concat("before", "body", F.lit(CLOSE)).alias("text"), F.length("before").cast("long").alias("loss_start"),
        F.when(F.col("trained"), F.length("body")).otherwise(0).cast("long").alias("loss_chars"), "complete",
    )


def trained_text(text: str = "text", start: str = "loss_start", chars: str = "loss_chars") -> Column:
    """The original text under an example's loss mask."""
    return unescape(F.substring(F.col(text), (F.col(start) + 1).cast("int"), F.col(chars).cast("int")))


def read_turns(text: str | Column) -> Column:
    """Parse a formatted example back into its turns, an array of (role, text)."""
    parts = F.split(text, CLOSE, -1)
    turns = F.slice(parts, 1, F.size(parts) - 1)
    return F.transform(turns, lambda t: F.struct(
        unescape(F.substr(F.substring_index(t, NAMED, 1), F.lit(len(OPEN) + 1)), ROLE_ESCAPES).alias("role"),
        unescape(F.substr(t, F.length(F.substring_index(t, NAMED, 1)) + len(NAMED) + 1)).alias("text"),
    ))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Digest what the examples of each conversation hold, read back from their text.

    Returns `conv_id`, `n_turns`, `turns_sha256` (of role, line break, text, line break per turn),
    `loss_chars` and `loss_sha256` (of all trainable text, in order), and `formatted_chars`.
    """
    per_conversation = examples.groupBy("conv_id").agg(
        F.max(F.when(F.col("complete"), F.col("text"))).alias("whole"),
        F.sort_array(F.collect_list(F.struct("example", trained_text().alias("text")))).alias("trained"),
        F.sum(F.length("text")).cast("long").alias("formatted_chars"),
    )
    break_ = F.lit("\n")
    return per_conversation.select(
        "conv_id", read_turns("whole").alias("turns"), F.array_join(F.transform("trained", lambda t: t["text"]), "").alias("trained"),
        "formatted_chars",
    ).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], break_, t["text"], break_)), ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars",
    )
