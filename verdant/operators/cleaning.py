"""Activity cleaning: repeats, collisions, noise and event classification.

All per-member work keeps the rows partitioned by (member, month bucket); see
``verdant.functions.sequencing``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdant.functions.expressions import first_rule_label, member_key, nullable_word_after
from verdant.functions.rules import DEFAULT_RULES, SIGNUP, STATUS_ACTIVITIES, TYPE_ACTIVITIES, Rules
from verdant.functions.sequencing import BUCKET, ordered_within
from verdant.functions.sizing import broadcast_if_small

DEDUP_KEYS = ("email", "activity_ts", "activity_type", "subject", "activity_status")
COLLISION_KEYS = ("email", BUCKET, "activity_ts", "activity_type")
EVENT_COLUMNS = ("source_seq", "email", "activity_type", "subject", "activity_ts", "activity_status")


def dedupe_activity(clean: DataFrame) -> DataFrame:
    """One row per distinct (email, time, type, subject, status), nulls equal,
    keeping the smallest source_seq.

    The grouping shuffles on all its keys (time included), so a busy member's
    rows spread over many tasks and combine map-side first. The month bucket is
    a function of the time and only carried along.
    """
    return (
        clean.groupBy("email", BUCKET, *DEDUP_KEYS[1:])
        .agg(F.min("source_seq").alias("source_seq"))
        .select(*EVENT_COLUMNS, BUCKET)
    )


def _with_collision_columns(deduped: DataFrame) -> DataFrame:
    group = Window.partitionBy(*COLLISION_KEYS)
    return deduped.withColumns(
        {
            "position": F.row_number().over(group.orderBy("source_seq")).cast("int"),
            "group_size": F.count(F.lit(1)).over(group).cast("int"),
        }
    ).withColumns(
        {
            # Few rows collide, and only theirs are looked at.
            name: F.when(F.col("group_size") > 1, nullable_word_after("subject", before))
            for name, before in (("from_word", "from "), ("to_word", " to "))
        }
    )


def find_collisions(deduped: DataFrame) -> DataFrame:
    """Rows sharing member, minute and activity type with at least one other row."""
    return _with_collision_columns(deduped).filter(F.col("group_size") > 1)


def select_best_transaction(deduped: DataFrame) -> DataFrame:
    """Keep one survivor per collision group by the fixed rules; pass other rows.

    Rows 1 and 2 are the group's two lowest source_seq; later rows never survive.
    Rules, first applicable wins: a sign-up where exactly one subject contains
    'Expired' keeps the other; likewise for 'Trial'; otherwise, for other types,
    row 2 continuing row 1 (to1 = from2, from1 <> to2) keeps row 2, the mirror
    case keeps row 1, exactly one 'Expired' keeps the other; else row 2.
    """
    marked = _with_collision_columns(deduped)
    group = Window.partitionBy(*COLLISION_KEYS)

    def at(position: int, column: str):
        return F.max(F.when(F.col("position") == position, F.col(column))).over(group)

    s1, s2 = at(1, "subject"), at(2, "subject")
    f1, f2 = at(1, "from_word"), at(2, "from_word")
    t1, t2 = at(1, "to_word"), at(2, "to_word")
    signup = F.col("activity_type") == SIGNUP
    exp1, exp2 = s1.contains("Expired"), s2.contains("Expired")
    tr1, tr2 = s1.contains("Trial"), s2.contains("Trial")

    def other_of(first_has):
        return F.when(first_has, F.lit(2)).otherwise(F.lit(1))

    keep = (
        F.when(signup & (exp1 != exp2), other_of(exp1))
        .when(signup & (tr1 != tr2), other_of(tr1))
        .when(~signup & (t1 == f2) & ~f1.eqNullSafe(t2), F.lit(2))
        .when(~signup & (t2 == f1) & ~f2.eqNullSafe(t1), F.lit(1))
        .when(~signup & (exp1 != exp2), other_of(exp1))
        .otherwise(F.lit(2))
    )
    survivors = marked.withColumn("_keep", keep).filter(
        (F.col("group_size") == 1) | (F.col("position") == F.col("_keep"))
    )
    return survivors.select(*EVENT_COLUMNS, BUCKET)


def drop_noise(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return events.filter(~F.col("subject").isin(list(rules.noise_subjects)))


def sequence_events(events: DataFrame) -> DataFrame:
    """Number each member's events from 0 in time order; type_raw = subject_n."""
    numbered = ordered_within(events, ["email"], ["activity_ts", "source_seq"], number="event_no")
    return numbered.withColumn("type_raw", F.concat(F.col("subject"), F.lit("_"), F.col("event_no").cast("string")))


def _classify(sequenced: DataFrame, activities: tuple[str, ...], rules: tuple[tuple[str, str], ...]) -> DataFrame:
    labelled = (
        sequenced.filter(F.col("activity_type").isin(list(activities)))
        .withColumn("type_clean", first_rule_label("subject", rules))
        .filter(F.col("type_clean").isNotNull())
        .withColumn("start_dt", F.col("activity_ts"))
    )
    ranked = ordered_within(labelled, ["email"], ["start_dt", "source_seq"], number="_rank")
    return ranked.select(
        "email",
        "source_seq",
        "start_dt",
        "type_raw",
        "type_clean",
        F.concat(F.col("type_clean"), F.lit("_"), F.col("_rank").cast("string")).alias("type"),
        BUCKET,
    )


def classify_type_events(sequenced: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Plan sign-ups and plan changes labelled by the ordered plan rules."""
    return _classify(sequenced, TYPE_ACTIVITIES, rules.type_rules)


def classify_status_events(sequenced: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Status changes labelled by the ordered status rules."""
    return _classify(sequenced, STATUS_ACTIVITIES, rules.status_rules)


def unclassified_events(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Subjects of membership events that match no rule, with their counts."""
    kept = drop_noise(events, rules).filter(F.col("activity_type").isin(list(TYPE_ACTIVITIES + STATUS_ACTIVITIES)))
    label = F.when(
        F.col("activity_type").isin(list(TYPE_ACTIVITIES)), first_rule_label("subject", rules.type_rules)
    ).otherwise(first_rule_label("subject", rules.status_rules))
    return (
        kept.filter(label.isNull())
        .groupBy("activity_type", "subject")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def credit_by_account_rule(activity: DataFrame, accounts: DataFrame) -> DataFrame:
    """Credit each raw activity to a member by the list of accounts that are not members.

    What a listed staff address entered belongs to the target, or to nobody without one; so does an
    activity without a source. Any other source is the member. `accounts` has (account_id, email,
    kind); of an address listed repeatedly, the smallest id counts. Every row comes back once."""
    listed = accounts.select(member_key("email").alias("email"), "account_id", "kind").filter(F.col("email").isNotNull())
    kinds = broadcast_if_small(listed.groupBy("email").agg(F.min_by("kind", "account_id").alias("kind")))
    rows = activity.select("source_seq", member_key("source_email").alias("source"), member_key("target_email").alias("target"))
    entered = rows.join(kinds.withColumnsRenamed({"email": "source", "kind": "source_kind"}), "source", "left")
    by_staff = F.col("source_kind").eqNullSafe("staff")
    credited = entered.select(
        "source_seq",
        F.when(by_staff | F.col("source").isNull(), F.col("target")).otherwise(F.col("source")).alias("email"),
        F.when(by_staff, F.col("source")).alias("entered_by"),
    )
    return credited.join(kinds, "email", "left").select("source_seq", "email", "entered_by", F.col("kind").alias("account_kind"))
