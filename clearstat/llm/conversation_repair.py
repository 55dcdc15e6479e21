"""Repair of conversation structure at the least cost, by iterative-deepening A*.

A sound conversation has an optional system turn and then pairs of a user's and an assistant's turn;
none is blank or repeats an earlier one. Turns can be deleted, given another role or inserted. A
depth-first search tries the edits in ASCII order under a bound on the cost that rises until a path
is accepted, so that path is the cheapest, and of those the first in ASCII order. A table holds for
each state in which the search failed what its rest costs at least.

Conversations of any length are cut into segments, also a single one that holds much of the corpus.
Every segment is searched from each role it may begin after to each role it may end with; few small
numbers per segment then decide which of these paths join to the best one for the conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from .blocks import bucket_count, materialize

SEGMENT_TURNS = 128
WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = ".!?"

DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 3, 2, 2, 1

# What stands before the next turn: nothing, a system, a user's or an assistant's turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
PLACES = 4
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLES = {USER: "user", ASSISTANT: "assistant"}
FOLLOWING = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}  # the role that an edit can put there
AT_END = {NOTHING: "", SYSTEM: INSERT * 2, USER: INSERT, ASSISTANT: ""}  # completes the last pair

# A turn's faults; the first that applies counts.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)


def _least_costs(turns: tuple[tuple[int, int], ...]) -> list[tuple[int, int]]:
    """For the turns from each place on, what they cost at least, and how much less if a system turn can still come.

    Counts faults, roles that cannot stay, and one edit for every two neighbours of the same role.
    """
    costs, total, run, systems = [(0, 0)], 0, (None, 0), 0
    for role, fault in reversed(turns):
        if fault in (BLANK, DUPLICATE):
            total += DELETE_COST
        else:
            total += TRUNCATED_COST * (fault == TRUNCATED)
            if role in (USER, ASSISTANT):
                run = (role, run[1] + 1) if run[0] == role else (role, 1)
                total += REROLE_COST * (run[1] % 2 == 0)
            else:
                total += REROLE_COST
                systems += role == SYSTEM
                run = (None, 0)
        costs.append((total, REROLE_COST * (systems > 0)))
    return costs[::-1]


def cheapest_edits(turns: tuple[tuple[int, int], ...], before: int, after: int) -> tuple[int, str] | None:
    """Cost and edits of the best path through ``turns`` (role and fault of each) that begins after the role
    ``before`` and ends, with its last turn, after the role ``after``; None if there is none."""
    if after == NOTHING and before != NOTHING:
        return None
    if after == SYSTEM and before != SYSTEM and not (before == NOTHING and any(r == SYSTEM and f not in (BLANK, DUPLICATE) for r, f in turns)):
        return None
    least = _least_costs(turns)
    failed: dict[tuple[int, int], float] = {}

    def search(i: int, place: int, left: float) -> tuple[float, str | None]:
        """The edits of the first accepted path that costs at most ``left``, or what any costs at least."""
        if i == len(turns):
            return (0 if place == after else inf), "" if place == after and left >= 0 else None
        bound = failed.get((i, place), least[i][0] - (least[i][1] if place == NOTHING else 0))
        if bound > left:
            return bound, None
        role, fault = turns[i]
        steps = [(DELETE, DELETE_COST, i + 1, place), (INSERT, INSERT_COST, i, FOLLOWING[place])]
        if fault not in (BLANK, DUPLICATE):
            cost = TRUNCATED_COST * (fault == TRUNCATED)
            if role == FOLLOWING[place] or (role == SYSTEM and place == NOTHING):
                steps.append((KEEP, cost, i + 1, role))
            steps.append((REROLE, REROLE_COST + cost, i + 1, FOLLOWING[place]))
        bound = inf
        for edit, cost, following, then in steps:
            rest, edits = search(following, then, left - cost)
            if edits is not None:
                return rest + cost, edit + edits
            bound = min(bound, rest + cost)
        failed[i, place] = bound
        return bound, None

    bound, edits = 0, None
    while edits is None:
        bound, edits = search(0, before, bound)
    return int(bound), edits


@lru_cache(maxsize=1 << 16)
def _paths(turns: bytes, befores: tuple[int, ...]) -> tuple[list, list, list]:
    """Cost, edits and ASCII rank of the best path for each ``PLACES * before + after``; cost -1 if there is none."""
    pairs = tuple((code // 4, code % 4) for code in turns)
    costs, edits, ranks = [-1] * PLACES**2, [None] * PLACES**2, [0] * PLACES**2
    for before in befores:
        own = [before * PLACES + after for after in range(PLACES)]
        for k in own:
            found = cheapest_edits(pairs, before, k % PLACES)
            if found:
                costs[k], edits[k] = found
        for rank, k in enumerate(sorted((k for k in own if costs[k] >= 0), key=lambda k: edits[k])):
            ranks[k] = rank
    return costs, edits, ranks


SEGMENT = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("number", pa.int32()), ("costs", pa.list_(pa.int32())), ("ranks", pa.list_(pa.int32())),
                     ("edits", pa.list_(pa.string())), ("roles", pa.list_(pa.string())), ("texts", pa.list_(pa.string())),
                     ("faults", pa.list_(pa.int32())), ("illegal", pa.int32()), ("ends", pa.list_(pa.int32())), ("turns", pa.list_(pa.int64()))])
SEGMENT_DDL = ("conv_id long, part int, number int, costs array<int>, ranks array<int>, edits array<string>, roles array<string>, texts array<string>,"
               " faults array<int>, illegal int, ends array<int>, turns array<long>")
LEGAL = np.zeros((PLACES, PLACES), bool)
LEGAL[SYSTEM, USER] = LEGAL[USER, ASSISTANT] = LEGAL[ASSISTANT, USER] = True


def _segments(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """Cut rows that are in order into segments and search each; also count its faults, illegal neighbours and turn numbers."""
    from pyspark import TaskContext

    part, number, previous = TaskContext.get().partitionId(), 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        ids, role, fault = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("conv_id", "initial", "fault"))
        turn = batch.column("turn").to_pylist()
        said = list(zip(ids.tolist(), turn, batch.column("said").to_pylist()))
        again = np.array([a == b for a, b in zip(said, [previous, *said])])
        fault = np.where(again & (fault != BLANK), DUPLICATE, fault)
        fresh = np.append(previous is not None and previous[0] != ids[0], ids[1:] != ids[:-1])  # begins a conversation for sure
        previous = said[-1]
        runs = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
        starts = np.concatenate([np.arange(a, b, limit) for a, b in zip(runs, np.append(runs[1:], len(ids)))])
        codes = (role * 4 + fault).astype(np.uint8).tobytes()
        columns = [[] for _ in range(7)]
        for a, b in zip(starts, np.append(starts[1:], len(ids))):
            costs, edits, ranks = _paths(codes[a:b], (NOTHING,) if fresh[a] else tuple(range(PLACES)))
            numbers = [t for t in turn[a:b] if t is not None]
            row = (costs, ranks, edits, np.bincount(fault[a:b], minlength=4)[1:], int((~LEGAL[role[a:b - 1], role[a + 1:b]]).sum()), [role[a], role[b - 1]],
                   [numbers[0], numbers[-1], len(set(numbers))] if numbers else [])
            for column, value in zip(columns, row):
                column.append(value)
        costs, ranks, edits, faults, illegal, ends, turns = columns
        offsets = pa.array(np.append(starts, len(ids)), pa.int32())
        texts = [pa.ListArray.from_arrays(offsets, batch.column(c)) for c in ("role", "text")]
        numbered = np.arange(number, number + len(starts))
        number += len(starts)
        values = [ids[starts], np.full(len(starts), part), numbered, costs, ranks, edits, *texts, faults, illegal, ends, turns]
        yield pa.RecordBatch.from_arrays([v if isinstance(v, pa.Array) else pa.array(v, f.type) for v, f in zip(values, SEGMENT)], schema=SEGMENT)


def search_segments(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Segments of all conversations with their best paths, in a written table."""
    order = F.coalesce("turn", F.lit(-2**63))  # turns without a number come first
    trimmed = F.rtrim("text", F.lit(WHITE_SPACE))
    initial = F.coalesce(*(F.when(F.startswith("role", F.lit(letter)), place) for letter, place in INITIALS.items()), F.lit(NOTHING))
    turns = (rows.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                         *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")))
             .withColumns({"said": F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")), "place": order}))
    # Few turns are ever repeated, so what is joined to the texts stays small.
    repeated = (turns.groupBy("conv_id", "said").agg(F.min("place").alias("first"), F.count("*").alias("times")).filter("times > 1")
                .select("conv_id", "said", "first"))
    fault = (F.when(trimmed == "", BLANK).when(F.col("place") > F.col("first"), DUPLICATE)
             .when(~F.right(trimmed, F.lit(1)).isin(*SENTENCE_ENDS), TRUNCATED).otherwise(SOUND))
    marked = turns.join(repeated, ["conv_id", "said"], "left").select("conv_id", "place", "turn", "role", "text", "said", initial.alias("initial"), fault.alias("fault"))
    keys = ["conv_id", "place", "role", F.left("text", F.lit(32))]  # long conversations are spread over tasks
    ordered = marked.repartitionByRange(bucket_count(spark, rows, 1), *keys).sortWithinPartitions("conv_id", "place", "role", "text")
    return materialize(spark, ordered.mapInArrow(lambda batches: _segments(batches, SEGMENT_TURNS), SEGMENT_DDL), "conversation-segments")


def _choose(segments: list[dict]) -> tuple[int, list[int]]:
    """The conversation's cost, and for each segment which of its paths to take."""
    to_go = [[INSERT_COST * len(AT_END[place]) for place in range(PLACES)]]
    for s in reversed(segments):
        to_go.append([min((s["costs"][PLACES * before + after] + to_go[-1][after] for after in range(PLACES) if s["costs"][PLACES * before + after] >= 0), default=inf)
                      for before in range(PLACES)])
    place, chosen = NOTHING, []
    for s, here, then in zip(segments, to_go[:0:-1], to_go[-2::-1]):
        paths = [PLACES * place + after for after in range(PLACES)]
        best = min((k for k in paths if s["costs"][k] >= 0 and s["costs"][k] + then[k % PLACES] == here[place]), key=lambda k: s["ranks"][k])
        chosen.append(best)
        place = best % PLACES
    return int(to_go[-1][NOTHING]), chosen


def _summary(segments: list[dict]) -> dict:
    """Faults, illegal neighbours and missing turn numbers of a whole conversation."""
    numbers = [s["turns"] for s in segments if s["turns"]]
    distinct = sum(n[2] for n in numbers) - sum(a[1] == b[0] for a, b in zip(numbers, numbers[1:]))
    blank, duplicate, truncated = (sum(s["faults"][k] for s in segments) for k in range(3))
    return {"gaps": numbers[-1][1] - numbers[0][0] + 1 - distinct if numbers else 0, "blank": blank, "duplicate": duplicate, "truncated": truncated,
            "illegal": sum(s["illegal"] for s in segments) + sum(not LEGAL[a["ends"][1], b["ends"][0]] for a, b in zip(segments, segments[1:]))}


def _apply(edits: str, before: int, roles: list[str], texts: list[str]) -> Iterator[tuple[str, str]]:
    """Role and text of the turns that the edits leave."""
    place, i = before, 0
    for edit in edits:
        if edit == KEEP:
            place = INITIALS[roles[i][0]]
            yield roles[i], texts[i]
        elif edit != DELETE:
            place = FOLLOWING[place]
            yield ROLES[place], texts[i] if edit == REROLE else ""
        i += edit != INSERT


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, dict | None, str, list[tuple[str, str]]]]:
    """Segment after segment: the conversation, with its last segment also its summary and cost, the edits and the turns left."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for conv_id, own in groupby(rows, key=lambda row: row["conv_id"]):
        segments, chosen, at = [], None, 0
        for row in own:
            if row["texts"] is None:  # the numbers of all segments come first
                segments.append(row)
                continue
            if chosen is None:
                cost, chosen = _choose(segments)
            path, last = chosen[at], at == len(chosen) - 1
            at += 1
            edits = row["edits"][path]
            turns = list(_apply(edits, path // PLACES, row["roles"], row["texts"]))
            if last:
                turns += _apply(AT_END[path % PLACES], path % PLACES, [], [""])
                edits += AT_END[path % PLACES]
            yield conv_id, _summary(segments) | {"cost": cost} if last else None, edits, turns


def _by_conversation(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Segments in order behind the numbers of all segments of their conversation, each conversation in one task's stream."""
    found = search_segments(spark, rows)
    numbers = found.withColumns({c: F.lit(None).cast(found.schema[c].dataType) for c in ("edits", "roles", "texts")})
    return (numbers.withColumn("whole", F.lit(False)).unionAll(found.withColumn("whole", F.lit(True)))
            .repartition(bucket_count(spark, found, 1), "conv_id").sortWithinPartitions("conv_id", "whole", "part", "number"))


def repair_conversations(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``turn`` (numbered from 0), ``role`` and ``text`` of each turn left or inserted.

    ``rows`` holds ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are taken by number,
    those without one first and those of the same number by role and text. Null roles and texts count as one space. Inserted turns have empty texts.
    Texts are blank if all is white space, duplicates if role and text occurred before, and truncated if they do not end a sentence.
    A conversation of which nothing can be kept has no rows.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, own in groupby(_repaired(batches), key=lambda segment: segment[0]):
            count = 0
            for *_, turns in own:
                columns = [[conv_id] * len(turns), range(count, count + len(turns)), *([t[k] for t in turns] for k in range(2))]
                count += len(turns)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return _by_conversation(spark, rows).mapInArrow(run, "conv_id long, turn long, role string, text string")


REPORT = {"gaps": "long", "blank": "long", "duplicate": "long", "truncated": "long", "illegal": "long", "cost": "long", "audit": "string", "repaired_sha256": "string"}


def repair_report(spark: SparkSession, rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation the faults found, the repair's cost, its edits, and a digest of the repaired turns.

    Takes the rows that ``repair_conversations`` takes. ``gaps`` counts missing turn numbers between the first and the last, ``illegal``
    neighbours whose roles cannot follow each other. The digest is that of ``role:text`` lines. Conversations that only
    ``conversations`` (``conv_id``) names have no faults, edits or turns.
    """
    schema = pa.schema([("conv_id", pa.int64()), *((name, pa.int64() if kind == "long" else pa.string()) for name, kind in REPORT.items())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, digest, audit, first = [], sha256(), [], True
        for conv_id, summary, edits, turns in _repaired(batches):
            audit.append(edits)
            for role, text in turns:
                digest.update(("" if first else "\n").encode() + f"{role}:{text}".encode())
                first = False
            if summary:
                found.append({"conv_id": conv_id, **summary, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()})
                digest, audit, first = sha256(), [], True
            if len(found) >= 5000:
                yield pa.RecordBatch.from_pylist(found, schema)
                found = []
        yield pa.RecordBatch.from_pylist(found, schema)

    report = _by_conversation(spark, rows).mapInArrow(run, "conv_id long, " + ", ".join(f"{name} {kind}" for name, kind in REPORT.items()))
    if conversations is None:
        return report
    missing = {name: F.lit(0) if kind == "long" else F.lit("") for name, kind in REPORT.items()} | {"repaired_sha256": F.sha2(F.lit(""), 256)}
    return conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct().join(report, "conv_id", "left").select(
        "conv_id", *(F.coalesce(F.col(name), missing[name]).cast(kind).alias(name) for name, kind in REPORT.items()))
