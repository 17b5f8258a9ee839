"""Unbroken runs in members' journeys: stretches of active membership, and the ways taken after a leave.

Runs are found from each row and its neighbour. The neighbour comes from the day-by-day sequencing
of `verdant.functions.sequencing`, so a member with very many rows is not one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.functions.expressions import ts_lit, whole_days_between
from verdant.functions.rules import ACTIVE, AS_OF
from verdant.functions.sequencing import BUCKET, bucket_at, carry_last_anchor, ordered_within

ORDER = ("start_dt", "source_seq")


def membership_spells(journey: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    """Every longest run of neighbouring active rows of a member, numbered from 1.

    A run lasts until the member's next row that is not active, whose start and state are returned;
    both are null while it is open, and its days then count to `as_of`."""
    neighbours = {"next_start": "start_dt", "next_seq": "source_seq", "next_state": "activity_calc"}
    rows = ordered_within(journey.select("email", BUCKET, *ORDER, "activity_calc", "row_num"), ["email"], ORDER, leads=neighbours)
    active, next_active = (F.col(c).isin(list(ACTIVE)) for c in ("activity_calc", "next_state"))

    def change(at: str, seq: str, state: str, opens):
        return F.struct(F.col(at).alias("start_dt"), F.col(seq).alias("source_seq"), F.col(state).alias("state"), opens.alias("opens"))

    first = F.when((F.col("row_num") == 1) & active, change(*ORDER, "activity_calc", F.lit(True)))
    then = F.when(F.col("next_start").isNotNull() & (active != next_active), change("next_start", "next_seq", "next_state", next_active))
    changes = rows.select("email", BUCKET, F.explode(F.array_compact(F.array(first, then))).alias("c")).select("email", BUCKET, "c.*")
    # Openings and closings alternate, so each opening is ended by the change after it.
    numbered = ordered_within(
        changes.withColumn(BUCKET, bucket_at("start_dt")),
        ["email"],
        ORDER,
        number="_change",
        leads={"end_dt": "start_dt", "end_state": "state"},
    )
    return numbered.filter("opens").select(
        "email",
        F.expr("_change div 2 + 1").alias("spell_no"),
        "start_dt",
        "end_dt",
        "end_state",
        whole_days_between("start_dt", F.coalesce("end_dt", ts_lit(as_of))).alias("days"),
    )


def leave_path_counts(journey: DataFrame) -> DataFrame:
    """The states from a leave to the next active row, or to the member's last row, and how often each such path is taken.

    A leave inside a path belongs to it, so a member's paths never overlap and the output doesn't
    grow with the square of a member's rows."""
    rows = journey.select("email", BUCKET, *ORDER, "activity_calc", "row_num").withColumn("_active", F.col("activity_calc").isin(list(ACTIVE)))
    rows = carry_last_anchor(rows, ["email"], ORDER, "_active", ["row_num"], "last_active")
    rows = ordered_within(rows, ["email"], ORDER, leads={"next_state": "activity_calc"})
    # What follows a row belongs to the stretch after the last active row so far; active rows end a stretch.
    own = F.when(F.col("row_num") == 1, F.struct(F.lit(0).cast("bigint").alias("stretch"), F.col("row_num").alias("place"), F.col("activity_calc").alias("state")))
    after = F.when(
        F.col("next_state").isNotNull(),
        F.struct(
            F.coalesce("last_active.row_num", F.lit(0)).cast("bigint").alias("stretch"),
            (F.col("row_num") + 1).alias("place"),
            F.col("next_state").alias("state"),
        ),
    )
    steps = rows.select("email", F.explode(F.array_compact(F.array(own, after))).alias("s")).select("email", "s.*")
    leave = F.when(F.col("state").contains("leave"), F.col("place"))
    stretches = steps.groupBy("email", "stretch").agg(
        F.min(leave).alias("first_leave"), F.sort_array(F.collect_list(F.struct("place", "state"))).alias("steps")
    )
    path = F.expr("transform(filter(steps, s -> s.place >= first_leave), s -> s.state)")
    paths = stretches.filter("first_leave is not null").select("email", path.alias("path"))
    return paths.groupBy("path").agg(
        F.first(F.element_at("path", -1).isin(list(ACTIVE))).alias("returned"),
        F.count(F.lit(1)).alias("absences"),
        F.count_distinct("email").alias("members"),
    )
