"""Conversations brought back into shape with the cheapest edits.

After an optional system message, users and assistants take turns: ``(s?(ua)+)?`` in
the initials of their roles. Messages are kept, deleted, given another role, or
inserted without text. Every way to edit a conversation has one whole number as its weight: its
high digits are the cost, its low digits the letters of the edits, first letter
first and zeros after the last. So the smallest number is the cheapest way, and of
equally cheap ones the first in the alphabet, and it spells out its own edits.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.llm.text import append_columns

DELETE, INSERT, KEEP, REROLE = "DIKR"  # in the order that settles ties
INSERT_COST, REROLE_COST, DELETE_COST, TRUNCATED_COST = 3, 3, 4, 3
ROLES = {"u": "user", "a": "assistant"}

_NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}  # after the role before it; "" is the start
_RIGHT_PAIRS = {"su", "ua", "au"}
_LAST_SIGN = re.compile(r"[^\x20\x09-\x0D](?=[\x20\x09-\x0D]*\Z)")

# Letters take three bits each. Weights cover a part of the conversation and start with a digit for the way that led
# there, so they stay short however long the conversation is. No two inserted messages ever follow each other in a
# cheapest way, so a part has at most two letters for each message.
_PART = 64
_DIGIT_BITS = 3
_COST_AT = _DIGIT_BITS * (2 * _PART + 3)
_LETTERS = (1 << _COST_AT) - 1
_DIGITS = {letter: number for number, letter in enumerate("DIKR", 1)}


def faults(messages: list[tuple[str | None, str | None]]) -> list[str]:
    """The first fault of each message (role, text): ``blank``, ``duplicate``, ``truncated`` or none (empty)."""
    seen, found = set(), []
    for message in messages:
        last = _LAST_SIGN.search(message[1] or "")
        fault = "blank" if not last else "duplicate" if message in seen else "" if last[0] in ".!?" else "truncated"
        seen.add(message)
        found.append(fault)
    return found


def _step(way: tuple[int, int], letter: str, cost: int) -> tuple[int, int]:
    """A way, as its weight and the place of its next letter, with one more edit."""
    weight, place = way
    return weight + (cost << _COST_AT) + (_DIGITS[letter] << place), place - _DIGIT_BITS


def _offer(ways: dict, role: str, way: tuple[int, int]) -> None:
    ways[role] = min(ways.get(role, way), way)


def cheapest_edits(initials: list[str], found: list[str]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits, given the role initial and the fault of each message."""
    ways = {"": (0, 0)}  # the best way that ends with each role
    history = []
    for start in range(0, len(initials) or 1, _PART):
        # Ways that end with different roles have different letters, and neither is the start of the other.
        order = sorted(ways, key=lambda role: ways[role][0] & _LETTERS)
        first = _COST_AT - _DIGIT_BITS
        ways = {
            role: (((ways[role][0] >> _COST_AT) << _COST_AT) + (number << first), first - _DIGIT_BITS)
            for number, role in enumerate(order, 1)
        }
        for initial, fault in zip(initials[start : start + _PART], found[start : start + _PART], strict=True):
            before = dict(ways)
            for role, way in ways.items():
                _offer(before, _NEXT[role], _step(way, INSERT, INSERT_COST))
            ways = {}
            for role, way in before.items():
                _offer(ways, role, _step(way, DELETE, DELETE_COST))
                if fault in ("blank", "duplicate"):
                    continue
                extra = TRUNCATED_COST if fault else 0
                _offer(ways, _NEXT[role], _step(way, REROLE, REROLE_COST + extra))
                if initial == _NEXT[role] or (role == "" and initial == "s"):
                    _offer(ways, initial, _step(way, KEEP, extra))
        history.append((order, ways))
    ends = [ways[role] for role in ("", "a") if role in ways]
    if "u" in ways:
        ends.append(_step(ways["u"], INSERT, INSERT_COST))
    best = min(ends)[0]
    cost, parts = best >> _COST_AT, []
    for order, _ in reversed(history):
        digits = [(best >> place) & 7 for place in range(_COST_AT - _DIGIT_BITS, -1, -_DIGIT_BITS)]
        parts.append("".join("DIKR"[digit - 1] for digit in digits[1:] if digit))
        came_from = order[digits[0] - 1]
        earlier = len(history) - len(parts) - 1
        if earlier >= 0:
            best = history[earlier][1][came_from][0]
    return cost, "".join(reversed(parts))


def edited(messages: list[tuple[str | None, str | None]], edits: str) -> list[tuple[str, str]]:
    """The messages that the edits leave."""
    result, last, rest = [], "", iter(messages)
    for letter in edits:
        role, text = ("", "") if letter == INSERT else next(rest)
        if letter == DELETE:
            continue
        if letter != KEEP:
            role = ROLES[_NEXT[last]]
        result.append((role, text or ""))
        last = role[0]
    return result


def repair(messages: list[tuple[str | None, str | None]]) -> dict:
    """Faults, cheapest edits and repaired messages of one conversation."""
    found, initials = faults(messages), [(role or "")[:1] for role, _ in messages]
    cost, edits = cheapest_edits(initials, found)
    wrong = sum(a + b not in _RIGHT_PAIRS for a, b in zip(initials, initials[1:]))
    counts = {kind: found.count(kind) for kind in ("blank", "duplicate", "truncated")}
    return counts | {"illegal": wrong, "cost": cost, "audit": edits, "messages": edited(messages, edits)}


MESSAGES = T.ArrayType(T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())]))
_FIELDS = [T.StructField(name, T.LongType()) for name in ("blank", "duplicate", "truncated", "illegal", "cost")]
_FIELDS += [T.StructField("audit", T.StringType()), T.StructField("messages", MESSAGES)]


def repaired(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) with its repaired ``messages``.

    Messages are taken by turn, then role and text; those without a turn come first. ``gaps`` counts the turns missing
    between the first and the last, and ``audit`` has one letter per edit. A missing text is blank, and a message with a missing
    role can't keep it. A row with neither role nor text is no message: it only names its conversation, which may be
    left without any. Such a conversation costs nothing and stays empty.
    """
    message = F.struct("turn", "role", "text")
    present = F.when(F.col("role").isNotNull() | F.col("text").isNotNull(), message)
    rows = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(present)).alias("given"))
    known = F.filter("given.turn", lambda turn: turn.isNotNull())
    gaps = F.array_max(known) - F.array_min(known) + 1 - F.size(F.array_distinct(known))
    whole = rows.select("conv_id", F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), "given")
    return append_columns(whole, ["given"], _FIELDS, lambda: _repair_batch).drop("given")


def _repair_batch(given: pa.Array) -> list[list]:
    found = [repair([(m["role"], m["text"]) for m in messages]) for messages in given.to_pylist()]
    return [[row[field.name] for row in found] for field in _FIELDS]


def digests(conversations: DataFrame) -> DataFrame:
    """Repaired conversations with a digest in place of their messages."""
    lines = F.transform("messages", lambda m: F.concat(m["role"], F.lit(":"), m["text"]))
    return conversations.withColumn("repaired_sha256", F.sha2(F.array_join(lines, "\n"), 256)).drop("messages")
