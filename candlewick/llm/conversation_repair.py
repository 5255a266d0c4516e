"""Repairs conversations whose turns are missing, repeated, cut off or out of order.

A sound conversation is an optional system turn and one or more pairs of a user turn and
an assistant turn, or nothing at all. Turns are kept (K), given another role (R), deleted
(D) or inserted with an empty text (I). The cheapest edits win; among equally cheap ones,
those whose letters come first in ASCII order.

The turns are parsed by generalised LR: a turn may be edited in several ways, and the
parser follows all of them in a graph-structured stack. Stacks with equal tops accept the
same turns from then on, so they are merged and the least (cost, letters) stays. That is
exact, since equally cheap edits of the same turns never begin with one another.

Long conversations are parsed in parts. Each part is parsed once from every stack top it
might begin with, and the parts of a conversation are then joined in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from candlewick.llm.text_arrays import arrow_rows, row_tuples

PART = 4096  # turns parsed together
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
ROLES = {"u": "user", "a": "assistant"}

# Tops of the stack: nothing yet, a system turn, a user turn without answer, whole pairs.
# An assistant turn completes a pair, which the parser reduces at once.
START, SYSTEM, USER, PAIRS = range(4)
SHIFT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): PAIRS, (PAIRS, "u"): USER}
#: The role that may be inserted or assigned at each top.
NEXT = {START: "u", SYSTEM: "u", USER: "a", PAIRS: "u"}
COMPLETE = (START, PAIRS)

SPACES = " \t\n\x0b\f\r"
Stack = dict[int, tuple[int, str]]


def _merge(stack: Stack, top: int, cost: int, letters: str) -> None:
    if top not in stack or (cost, letters) < stack[top]:
        stack[top] = (cost, letters)


def _insert(stack: Stack) -> Stack:
    """The stack with turns inserted wherever that is the cheapest way to a top."""
    for _ in range(len(COMPLETE) + 1):
        for top, (cost, letters) in list(stack.items()):
            _merge(stack, SHIFT[top, NEXT[top]], cost + INSERT_COST, letters + "I")
    return stack


def parse(turns: tuple[tuple[str, str, int], ...], top: int = START) -> Stack:
    """Cheapest edits from ``top`` to every top. A turn is its role's initial, its fault and its number of copies.

    Faults are ``"delete"`` (has to go), ``"truncated"`` and ``""``. All copies but the first have to go.
    """
    stack = _insert({top: (0, "")})
    for initial, fault, copies in turns:
        after: Stack = {}
        for top, (cost, letters) in stack.items():
            _merge(after, top, cost + DELETE_COST, letters + "D")
            if fault != "delete":
                kept = cost + (TRUNCATED_COST if fault == "truncated" else 0)
                if (top, initial) in SHIFT:
                    _merge(after, SHIFT[top, initial], kept, letters + "K")
                _merge(after, SHIFT[top, NEXT[top]], kept + REROLE_COST, letters + "R")
        if copies > 1:
            after = {t: (c + DELETE_COST * (copies - 1), s + "D" * (copies - 1)) for t, (c, s) in after.items()}
        stack = _insert(after)
    return stack


@lru_cache(maxsize=5000)
def _parse_short(turns: tuple) -> list[Stack]:
    return [parse(turns, top) for top in range(4)]


def _legal(first: str, second: str) -> bool:
    return first + second in ("su", "ua", "au")


def _turns(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """The turns under fixed names, with the part of the conversation they belong to."""
    content = F.sha2(F.to_json(F.struct("conversation", "role", "text")), 256)
    return (turns.select(F.col(conversation).alias("conversation"), F.col(turn).cast("long").alias("turn"),
                         F.coalesce(F.col(role), F.lit(" ")).alias("role"), F.coalesce(F.col(text), F.lit(" ")).alias("text"))
            .select("*", F.floor(F.col("turn") / PART).alias("part"), content.alias("content")))


def _faults(turns: DataFrame) -> DataFrame:
    """One slim row for equal rows of a turn: its role's initial, its fault and the number of copies."""
    words = F.rtrim("text", F.lit(SPACES))
    fault = F.when(words == "", "blank").when(~F.substring(words, -1, 1).isin(*".!?"), "truncated").otherwise("")
    rows = (turns.groupBy("conversation", "part", "turn", "content", F.substring("role", 1, 1).alias("initial"),
                          fault.alias("fault"))
            .agg(F.count("*").alias("copies")))
    place = F.struct(F.col("turn").isNotNull(), "turn")
    # Under a key of their own, so that Spark can split a text that fills much of the table when it joins.
    first = rows.groupBy("content").agg(F.min(place).alias("first")).select(F.upper("content").alias("known"), "first")
    repeated = (F.col("fault") != "blank") & (place > F.col("first"))
    return (rows.join(first, F.upper("content") == F.col("known"))
            .withColumn("fault", F.when(repeated, "duplicate").otherwise(F.col("fault"))))


_COUNTS = ("blank", "duplicate", "truncated", "illegal", "turns")


def _parse_parts(rows: DataFrame) -> DataFrame:
    """For every part, its faults and its cheapest edits between all pairs of tops."""
    schema = T.StructType([rows.schema["conversation"], rows.schema["part"]]
                          + [T.StructField(c, T.LongType()) for c in ("piece", "low", "high", *_COUNTS)]
                          + [T.StructField(c, T.StringType()) for c in ("first", "last")]
                          + [T.StructField("costs", T.ArrayType(T.LongType())), T.StructField("edits", T.ArrayType(T.StringType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (conversation, part), found in groupby(row_tuples(batches), key=itemgetter(0, 1)):
            before = None  # the turn number that the piece before ended with
            for piece, group in groupby(enumerate(found), key=lambda r: r[0] // PART):
                pattern, numbers, counts = [], set(), dict.fromkeys(_COUNTS, 0)
                last = None
                for _, (_, _, number, _, initial, fault, copies) in group:
                    if fault in ("blank", "duplicate"):
                        counts[fault] += copies
                        pattern.append((initial, "delete", copies))
                    else:
                        counts["truncated"] += fault == "truncated"
                        counts["duplicate"] += copies - 1
                        pattern.append((initial, fault, copies))
                    counts["illegal"] += copies - 1 + (last is not None and not _legal(last, initial))
                    last = initial
                    if number is not None:
                        numbers.add(number)
                counts["turns"] = len(numbers - {before})
                before = max(numbers, default=None)
                turns = tuple(pattern)
                stacks = _parse_short(turns) if len(turns) < 50 else [parse(turns, top) for top in range(4)]
                ways = [stack.get(to, (None, None)) for stack in stacks for to in range(4)]
                yield (conversation, part, piece, min(numbers, default=None), before, *counts.values(), pattern[0][0], last,
                       [w[0] for w in ways], [w[1] for w in ways])

    source = rows.select("conversation", "part", "turn", "content", "initial", "fault", "copies")
    return (source.repartition("conversation", "part").sortWithinPartitions("conversation", "part", "turn", "initial", "content")
            .mapInArrow(arrow_rows(run, to_arrow_schema(schema)), schema))


def _join_parts(parts: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost, and the edits and first top of each part."""
    edits = T.StructType([parts.schema["part"], T.StructField("top", T.IntegerType()), T.StructField("edits", T.StringType())])
    schema = T.StructType([parts.schema["conversation"]]
                          + [T.StructField(c, T.LongType()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
                          + [T.StructField("parts", T.ArrayType(edits))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conversation, found in groupby(row_tuples(batches), key=itemgetter(0)):
            low = high = last = None
            sums = [0] * len(_COUNTS)
            stack = {START: (0, ())}
            for _, part, _, least, most, *counts, first, end, costs, ways in found:
                sums = [a + b for a, b in zip(sums, counts)]
                sums[3] += last is not None and not _legal(last, first)
                last, low, high = end, least if low is None else low, high if most is None else most
                after = {}
                for top, (cost, path) in stack.items():
                    for to in range(4):
                        if costs[4 * top + to] is None:
                            continue
                        new = cost + costs[4 * top + to], (*path, (part, top, ways[4 * top + to]))
                        if to not in after or new[0] < after[to][0] or (new[0] == after[to][0] and _letters(new) < _letters(after[to])):
                            after[to] = new
                stack = after
            cost, path = min((stack[t] for t in COMPLETE if t in stack), key=lambda way: (way[0], _letters(way)))
            joined = [(part, list(pieces)) for part, pieces in groupby(path, key=itemgetter(0))]
            yield (conversation, 0 if low is None else high - low + 1 - sums[4], *sums[:4], cost,
                   [{"part": part, "top": pieces[0][1], "edits": "".join(p[2] for p in pieces)} for part, pieces in joined])

    return (parts.repartition("conversation").sortWithinPartitions("conversation", "part", "piece")
            .mapInArrow(arrow_rows(run, to_arrow_schema(schema)), schema))


def _letters(way: tuple) -> str:
    return "".join(p[2] for p in way[1])


def find_repairs(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """The faults of every conversation and its cheapest repair, one row per conversation.

    Turns are taken in order of their number, null ones first; of the same number, equal rows
    stand together. Null roles and texts count as one space, and null conversations as one.
    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles can't follow each
    other. A turn counts for its first fault only: ``blank``, ``duplicate`` (role and text seen
    before) or ``truncated`` (doesn't end in ``.``, ``!`` or ``?``). ``parts`` holds the edits.
    """
    return _join_parts(_parse_parts(_faults(_turns(turns, conversation, turn, role, text))))


def apply_repairs(turns: DataFrame, repairs: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                  role: str = "role", text: str = "text") -> DataFrame:
    """The turns of the repaired conversations, in order of ``part`` and ``place``.

    ``turns`` and the column names have to be those that ``find_repairs`` was given. Inserted
    turns have no number and an empty text.
    """
    rows = _turns(turns, conversation, turn, role, text)
    edits = (repairs.select("conversation", F.explode("parts").alias("p"))
             .select("conversation", "p.part", F.col("p.top").alias("top"), F.col("p.edits").alias("text")))
    schema = T.StructType([rows.schema["conversation"], rows.schema["part"], T.StructField("place", T.LongType()),
                           T.StructField("turn", T.LongType()), T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (conversation, part), found in groupby(row_tuples(batches), key=itemgetter(0, 1)):
            _, _, top, _, _, letters, *_ = next(found)  # the edits sort before the turns
            for place, letter in enumerate(letters):
                number, role, text = (None, "", "") if letter == "I" else next(found)[3:6]
                if letter == "D":
                    continue
                if letter != "K":
                    role = ROLES[NEXT[top]]
                top = SHIFT[top, role[0]]
                yield conversation, part, place, number, role, text

    both = rows.withColumn("top", F.lit(None).cast("int")).unionByName(edits, allowMissingColumns=True)
    return (both.select("conversation", "part", "top", "turn", "role", "text", F.substring("role", 1, 1).alias("initial"), "content")
            .repartition("conversation", "part")
            .sortWithinPartitions("conversation", "part", F.col("top").isNull(), "turn", "initial", "content")
            .mapInArrow(arrow_rows(run, to_arrow_schema(schema)), schema))
