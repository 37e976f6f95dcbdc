"""Chat logs as training text.

A conversation arrives as a log of events: pieces of a message as they were
streamed, edits that replace it and regenerations that start it anew. The log
is folded into final messages, which are rendered with marks around each turn.
Control strings inside messages are escaped, so no message can forge a turn, and
reading the text back gives the messages exactly. All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE_MARK, TEXT_MARK, END_MARK = "<|turn|>", "<|text|>", "<|end|>"

# Control strings of common chat templates: <|...|>, <s>, </s>, [INST] and [/INST]. One that stands in a message
# gets a backslash after its first character, or one more if it has some already.
_CONTROL = r"([<\[])(\\*)(\||/?s>|/?INST\])"
_ESCAPED = r"([<\[])\\(\\*)(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """``text`` without control strings."""
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages from a log of events.

    ``events`` has ``conversation``, ``message`` (one value per message), ``seq`` (its order in the
    conversation), ``kind``, ``role`` and ``text``. A ``delta`` adds its text to the message, an ``edit``
    replaces what the message held, and a ``regenerate`` drops it and starts with its own text. Events of
    equal ``seq`` are taken in order of kind, role and text. A missing text adds nothing. The role is the
    latest one given. Returns ``conversation``, ``message``, ``seq`` (of the first event), ``role`` and ``text``.
    """
    event = F.struct("seq", "kind", "role", "text")
    messages = (
        events.repartition("conversation")
        .groupBy("conversation", "message")
        .agg(F.array_sort(F.collect_list(event)).alias("events"))
    )
    restarts = F.transform("events", lambda e, i: F.when(e["kind"].isin("edit", "regenerate"), i + 1))
    first = F.coalesce(F.array_max(restarts), F.lit(1))
    current = F.slice("events", first, F.size("events") - first + 1)
    roles = F.filter("events", lambda e: e["role"].isNotNull())
    return messages.select(
        "conversation",
        "message",
        F.col("events")[0]["seq"].alias("seq"),
        F.try_element_at(roles, F.lit(-1))["role"].alias("role"),
        F.array_join(F.transform(current, lambda e: e["text"]), "").alias("text"),
    )


def render(messages: DataFrame, learnt_role: str = "assistant") -> DataFrame:
    """One row per conversation with its messages in order of ``seq``, then role and text, as training text.

    ``segments`` is the text in pieces, each marked whether a model learns from it: only the texts of
    ``learnt_role`` are. ``formatted`` is the whole text. A missing role or text is rendered as empty.
    """
    role = F.coalesce("role", F.lit(""))
    message = F.struct("seq", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = messages.groupBy("conversation").agg(F.array_sort(F.collect_list(message)).alias("turns"))

    def segment(text: Column, learnt: Column) -> Column:
        return F.struct(text.alias("text"), learnt.alias("learnt"))

    segments = F.flatten(
        F.transform(
            "turns",
            lambda turn: F.array(
                segment(F.concat(F.lit(ROLE_MARK), escape(turn["role"]), F.lit(TEXT_MARK)), F.lit(False)),
                segment(escape(turn["text"]), turn["role"] == learnt_role),
                segment(F.lit(END_MARK + "\n"), F.lit(False)),
            ),
        )
    )
    return turns.select("conversation", segments.alias("segments")).withColumn(
        "formatted", F.array_join("segments.text", "")
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a rendered conversation, each with its ``role`` and ``text`` as they were given."""
    parts = F.split(formatted, r"<\|end\|>\n", -1)
    halves = F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda part: F.split(part, r"<\|text\|>", 2))
    return F.transform(
        halves,
        lambda half: F.struct(
            unescape(F.substr(half[0], F.lit(len(ROLE_MARK) + 1))).alias("role"), unescape(half[1]).alias("text")
        ),
    )


def learnt_text(segments: Column) -> Column:
    """All text under the loss mask, as it was given."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learnt"]), lambda s: unescape(s["text"])), "")


def formatted_turns(turns: DataFrame) -> DataFrame:
    """Conversations given one row per turn (``conv_id``, ``turn``, ``role``, ``text``), rendered as by ``render``.

    Every row is a message of its own, also where rows repeat.
    """
    events = turns.select(
        F.col("conv_id").alias("conversation"),
        F.monotonically_increasing_id().alias("message"),
        F.col("turn").alias("seq"),
        F.lit("delta").alias("kind"),
        "role",
        "text",
    )
    return render(fold_events(events))


def digests(rendered: DataFrame) -> DataFrame:
    """Per rendered conversation, its turns and the text under its loss mask, read back and digested."""
    read = rendered.select(
        "conversation", "formatted", read_turns(F.col("formatted")).alias("turns"), learnt_text(F.col("segments")).alias("learnt")
    )
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return read.select(
        F.col("conversation").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "formatted",
    )
