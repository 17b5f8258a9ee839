"""Find what is wrong with conversations and mend them by the cheapest edits.

A well-formed conversation is empty, or has an optional system turn and then pairs of a user and
an assistant turn. The edits are found by iterative-deepening A*: a depth-first search tries
edits in the order of their letters under a cost bound that rises until a path is accepted.
States that failed with as much cost left are not entered again, so of the cheapest edits the
ones first in order are found.

The search sees one letter and one fault for each turn, never texts. Texts are shuffled once, to
be mended as a stream of turns, so no task holds a conversation's texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import islice
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from verdant.llm.text import BATCH_ROWS, WORD_SPACE, whole_text

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: Added for a truncated turn that stays.
TRUNCATED_COST = 5
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)

# What the turns so far end with.
START, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = (START, ASSISTANT)
AFTER = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
#: The state after the one role other than system that may come next.
NEXT = (USER, USER, ASSISTANT, USER)
ROLE_OF = {USER: "user", ASSISTANT: "assistant"}
#: Role initials that may follow each other.
LEGAL_PAIRS = ("su", "ua", "au")

Turn = tuple[str, int]  # role initial, fault


def edits(turn: Turn | None, state: int) -> Iterator[tuple[str, int, int, int]]:
    """(edit, cost, turns used, next state) of what can be done next, in the order of the letters."""
    if turn is not None:
        yield DELETE, COST[DELETE], 1, state
    yield INSERT, COST[INSERT], 0, NEXT[state]
    if turn is not None and turn[1] not in (BLANK, DUPLICATE):
        kept = TRUNCATED_COST if turn[1] == TRUNCATED else 0
        if (state, turn[0]) in AFTER:
            yield KEEP, COST[KEEP] + kept, 1, AFTER[state, turn[0]]
        yield REROLE, COST[REROLE] + kept, 1, NEXT[state]


def least_costs(turns: Sequence[Turn]) -> list[list[int]]:
    """Lower bounds for the cost from each turn and state on: the cost if a conversation could end anywhere."""
    bounds = [[0] * 4]
    for turn in reversed(turns):
        after = bounds[-1]
        here = [min(cost + after[then] for edit, cost, _, then in edits(turn, state) if edit != INSERT) for state in range(4)]
        for _ in range(2):  # more than two insertions in a row only repeat a state
            here = [min(cost, COST[INSERT] + here[NEXT[state]]) for state, cost in enumerate(here)]
        bounds.append(here)
    return bounds[::-1]


def cheapest_edits(turns: Sequence[Turn]) -> tuple[str, int]:
    """The cheapest edits that make the turns well-formed, first in order among equals, and their cost."""
    least = least_costs(turns)
    bound = least[0][START]
    while True:
        failed: dict[tuple[int, int], int] = {}
        over, path = inf, []
        first = turns[0] if turns else None
        stack = [(0, START, bound, edits(first, START))]
        while stack:
            place, state, left, choices = stack[-1]
            if place == len(turns) and state in COMPLETE:
                return "".join(path), bound - left
            for edit, cost, used, then in choices:
                there, rest = place + used, left - cost
                if rest < least[there][then]:
                    over = min(over, bound + least[there][then] - rest)
                elif failed.get((there, then), -1) < rest:
                    path.append(edit)
                    stack.append((there, then, rest, edits(turns[there] if there < len(turns) else None, then)))
                    break
            else:
                failed[place, state] = left
                stack.pop()
                if path:
                    path.pop()
        bound = over


def batched(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in record batches of up to BATCH_ROWS."""
    while batch := list(islice(rows, BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(batch, schema)


def _audited(conversation: object, turns: list[tuple]) -> dict:
    """One conversation's faults and edits, from (turn, role initial, fault, key) of its turns in order."""
    seen, marked = set(), []
    for _, initial, fault, key in turns:
        marked.append((initial, DUPLICATE if fault != BLANK and key in seen else fault))
        seen.add(key)
    audit, cost = cheapest_edits(marked)
    numbers = {turn[0] for turn in turns if turn[0] is not None}
    faults = [fault for _, fault in marked]
    return {
        "conversation": conversation,
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        "blank": faults.count(BLANK),
        "duplicate": faults.count(DUPLICATE),
        "truncated": faults.count(TRUNCATED),
        "illegal": sum(a[0] + b[0] not in LEGAL_PAIRS for a, b in zip(marked, marked[1:])),
        "cost": cost,
        "audit": audit,
    }


AUDIT_FIELDS = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
ORDER = ("turn", "role", "tie")


def _ordered_turns(rows: DataFrame, id_column: str) -> DataFrame:
    """(conversation, turn, role, text, tie): by turn, nulls first; turns with one number by role and text."""
    turns = rows.select(F.col(id_column).alias("conversation"), F.col("turn").cast("long"), whole_text("role").alias("role"), whole_text("text").alias("text"))
    return turns.withColumn("tie", F.struct(F.left("text", F.lit(100)), F.xxhash64("text")))


def _by_conversation(rows: DataFrame, *order: str) -> DataFrame:
    return rows.repartition("conversation").sortWithinPartitions("conversation", *order)


def audit_conversations(rows: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """(conversation, gaps, blank, duplicate, truncated, illegal, cost, audit) of each conversation.

    `rows` has the columns turn, role and text. `gaps` counts the missing turn numbers, `illegal`
    the neighbours whose roles may not follow each other. A turn is blank, or repeats an earlier
    one's role and text, or is truncated: it does not end a sentence. `audit` has a letter for each
    edit: (K)eep, (R)erole, (D)elete, (I)nsert. Null roles and texts count as empty, a null id is an
    id like others, and repeated rows are duplicates. A very long conversation takes memory for
    some numbers for each turn.
    """
    turns = _ordered_turns(rows, id_column)
    shown = F.rtrim(F.translate("text", WORD_SPACE, " " * len(WORD_SPACE)))
    ended = F.right(shown, F.lit(1)).isin(".", "!", "?")
    fault = F.when(shown == "", BLANK).when(ended, SOUND).otherwise(TRUNCATED)
    key = F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))
    marks = turns.select("conversation", *ORDER, F.left("role", F.lit(1)).alias("initial"), fault.alias("fault"), key.alias("key"))
    schema = f"conversation {dict(turns.dtypes)['conversation']}, {AUDIT_FIELDS}"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def audited(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        turns, current = [], None
        for batch in batches:
            columns = [batch.column(name).to_pylist() for name in ("conversation", "turn", "initial", "fault", "key")]
            for conversation, *turn in zip(*columns, strict=True):
                if turns and conversation != current:
                    yield _audited(current, turns)
                    turns = []
                current = conversation
                turns.append(tuple(turn))
        if turns:
            yield _audited(current, turns)

    return _by_conversation(marks, *ORDER).mapInArrow(lambda batches: batched(audited(batches), arrow_schema), schema)


def repair_conversations(rows: DataFrame, audits: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """(conversation, place, role, text): the turns left after the edits of `audit_conversations`.

    `audits` comes from the same rows. Places count from 0. Each partition holds whole
    conversations, one after the other in order. Inserted turns have an empty text."""
    turns = _ordered_turns(rows, id_column).withColumns({"audit": F.lit(None).cast("string"), "is_turn": F.lit(True)})
    heads = audits.select("conversation", "audit", F.lit(False).alias("is_turn"))
    stream = _by_conversation(heads.unionByName(turns, allowMissingColumns=True), "is_turn", *ORDER).drop("tie", "turn")
    schema = f"conversation {dict(turns.dtypes)['conversation']}, place long, role string, text string"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        conversation, letters, at, place, state = None, "", 0, 0, START

        def inserted() -> Iterator[dict]:
            nonlocal at, place, state
            while letters[at : at + 1] == INSERT:
                state = NEXT[state]
                yield {"conversation": conversation, "place": place, "role": ROLE_OF[state], "text": ""}
                at, place = at + 1, place + 1

        for batch in batches:
            columns = [batch.column(name).to_pylist() for name in ("conversation", "audit", "is_turn", "role", "text")]
            for named, audit, is_turn, role, text in zip(*columns, strict=True):
                if not is_turn:
                    yield from inserted()  # at the end of the conversation before
                    conversation, letters, at, place, state = named, audit, 0, 0, START
                    continue
                yield from inserted()
                edit, at = letters[at], at + 1
                if edit == DELETE:
                    continue
                state = NEXT[state] if edit == REROLE else AFTER[state, role[0]]
                yield {"conversation": conversation, "place": place, "role": ROLE_OF[state] if edit == REROLE else role, "text": text}
                place += 1
        yield from inserted()

    return stream.mapInArrow(lambda batches: batched(repaired(batches), arrow_schema), schema)


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """(conversation, sha256) over the lines `role:text` of each conversation that has turns left.

    Takes what `repair_conversations` returns, in its order, and reads it as a stream."""
    schema = f"conversation {dict(repaired.dtypes)['conversation']}, sha256 string"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        conversation, digest = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["place"] == 0:
                    if digest:
                        yield {"conversation": conversation, "sha256": digest.hexdigest()}
                    conversation, digest = row["conversation"], sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{row['role']}:{row['text']}".encode())
        if digest:
            yield {"conversation": conversation, "sha256": digest.hexdigest()}

    return repaired.mapInArrow(lambda batches: batched(digests(batches), arrow_schema), schema)
