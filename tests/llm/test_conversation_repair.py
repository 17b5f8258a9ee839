"""Conversation repair against every possible edit of short conversations. All turns are made up."""

import random
import re
from hashlib import sha256
from itertools import product

import pytest

from verdant.llm.conversation_repair import (
    BLANK,
    COST,
    SOUND,
    TRUNCATED,
    TRUNCATED_COST,
    audit_conversations,
    cheapest_edits,
    repair_conversations,
    transcript_digests,
)

WELL_FORMED = re.compile(r"(s?(ua)+)?")


def every_edit(turns, room):
    """(audit, cost, roles) of all edits with at most `room` insertions."""
    if not turns:
        yield "", 0, ""
    else:
        (role, fault), rest = turns[0], turns[1:]
        for audit, cost, roles in every_edit(rest, room):
            yield "D" + audit, COST["D"] + cost, roles
            if fault in (SOUND, TRUNCATED):
                kept = cost + (TRUNCATED_COST if fault == TRUNCATED else 0)
                yield "K" + audit, kept, role + roles
                for other in "ua":
                    yield "R" + audit, COST["R"] + kept, other + roles
    if room:
        for audit, cost, roles in every_edit(turns, room - 1):
            for other in "ua":
                yield "I" + audit, COST["I"] + cost, other + roles


@pytest.mark.parametrize("seed", range(4))
def test_cheapest_edits_are_the_least_of_all(seed):
    draw = random.Random(seed)
    for _ in range(40):
        turns = [(draw.choice("suuaat "), draw.choice([SOUND, SOUND, SOUND, BLANK, TRUNCATED])) for _ in range(draw.randint(0, 5))]
        cost, audit = min((cost, audit) for audit, cost, roles in every_edit(turns, 2) if WELL_FORMED.fullmatch(roles))
        assert cheapest_edits(turns) == (audit, cost), turns


def test_a_long_conversation_is_searched_fast():
    draw = random.Random(1)
    turns = [(draw.choice("sua"), draw.choice([SOUND, SOUND, BLANK, TRUNCATED])) for _ in range(20_000)]
    audit, cost = cheapest_edits(turns)
    assert len(audit) - audit.count("I") == len(turns) and cost > 0


def rows(spark, turns):
    return spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, place int, `audit` string")


def repaired(spark, turns):
    found = rows(spark, [(*turn, 1, "x") for turn in turns])
    audits = audit_conversations(found)
    mended = repair_conversations(found, audits)
    lines = {}
    for r in sorted(mended.collect(), key=lambda r: r.place):
        lines.setdefault(r.conversation, []).append(f"{r.role}:{r.text}")
    digests = {r.conversation: r.sha256 for r in transcript_digests(mended).collect()}
    assert digests == {k: sha256("\n".join(v).encode()).hexdigest() for k, v in lines.items()}
    return {r.conversation: r for r in audits.collect()}, lines


def test_faults_and_edits_by_hand(spark):
    audits, lines = repaired(
        spark,
        [
            (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi!"),  # nothing wrong
            (2, 4, "user", "Why?"), (2, 6, "user", "So."), (2, 7, "user", " \n"), (2, 9, "assistant", "Why?"),
            (3, 0, "system", "Be brief."), (3, 1, "user", "A?"), (3, 1, "user", "A?"), (3, 2, "assistant", "it was"),
            (4, None, "user", "One."), (4, None, None, None),
            (None, 1, "tool", "x."),
        ],
    )
    assert (audits[1].audit, audits[1].cost, audits[1].gaps, audits[1].illegal) == ("KK", 0, 0, 0)
    # Deleting one of the two user turns costs 2 and comes before keeping it.
    assert (audits[2].audit, audits[2].cost, audits[2].gaps, audits[2].blank, audits[2].illegal) == ("DKDK", 4, 2, 1, 2)
    assert lines[2] == ["user:So.", "assistant:Why?"]
    # Two new roles and two deletions cost 6; keeping the truncated answer costs 2 + 5.
    assert (audits[3].audit, audits[3].cost, audits[3].duplicate, audits[3].truncated) == ("RRDD", 6, 1, 1)
    assert lines[3] == ["user:Be brief.", "assistant:A?"]
    assert (audits[4].audit, audits[4].gaps, audits[4].blank) == ("DD", 0, 1)
    assert (audits[None].audit, audits[None].cost) == ("D", 2) and None not in lines and 4 not in lines


def test_inserted_turns_and_neighbouring_conversations(spark):
    turns = [(k, t, role, f"{role} {t}.") for k in range(50) for t, role in enumerate(["user", "assistant", "user", "assistant", "assistant"][: k % 6])]
    audits, lines = repaired(spark, turns)
    assert len(audits) == len({t[0] for t in turns})
    assert all(WELL_FORMED.fullmatch("".join(line[0] for line in text)) for text in lines.values())


def test_no_conversations(spark):
    none = rows(spark, []).limit(0)
    audits = audit_conversations(none)
    assert audits.collect() == repair_conversations(none, audits).collect() == []
