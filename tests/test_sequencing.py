"""The bucketed per-member helpers give the same answers as whole-member windows.

The rows are built here: one hot member spread over many months (with ties in
time broken by source_seq), a member with a single row, and a member whose
rows sit in one month only.
"""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from verdant.functions.sequencing import (
    BUCKET,
    busy_members,
    carry_last_anchor,
    key_aggregates,
    next_anchor_after,
    ordered_within,
    split_alike,
    split_busy,
)


@pytest.fixture(scope="module", params=["all split by month", "the hot member split by day"])
def events(spark, request):
    rows = []
    seq = 0
    base = datetime(2021, 1, 1, 8, 0)
    for i in range(240):  # hot member: two rows at the same time every three days, over a year
        t = base + timedelta(days=(i // 2) * 3)
        seq += 1
        rows.append(("hot@example.org", seq, t, i % 5 == 0))
    rows.append(("single@example.org", 10_000, datetime(2022, 3, 4, 9, 30), True))
    for k in range(4):
        rows.append(("month@example.org", 20_000 + k, datetime(2023, 5, 1 + k, 12, 0), k == 2))
    df = spark.createDataFrame(rows, "email string, source_seq long, ts timestamp_ntz, flag boolean")
    if request.param == "the hot member split by day":
        return split_busy(df, "ts", ["hot@example.org"])
    return df.withColumn(BUCKET, F.trunc(F.to_date("ts"), "month"))


def _collect(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_ordered_within_matches_whole_member_window(events):
    got = ordered_within(
        events, ["email"], ["ts", "source_seq"], number="n", leads={"next_ts": "ts", "next_seq": "source_seq"}, total="rows"
    )
    w = Window.partitionBy("email").orderBy("ts", "source_seq")
    want = events.select(
        "*",
        (F.row_number().over(w) - 1).cast("bigint").alias("n"),
        F.lead("ts").over(w).alias("next_ts"),
        F.lead("source_seq").over(w).alias("next_seq"),
        F.count(F.lit(1)).over(Window.partitionBy("email")).cast("bigint").alias("rows"),
    )
    cols = ["email", "source_seq", "n", "next_ts", "next_seq", "rows"]
    assert _collect(got, cols) == _collect(want, cols)


def test_carry_last_anchor_matches_brute_force(events):
    got = carry_last_anchor(events, ["email"], ["ts", "source_seq"], "flag", ["source_seq"], "anchor")
    got_rows = {(r["email"], r["source_seq"]): (r["anchor"]["source_seq"] if r["anchor"] else None) for r in got.collect()}
    by_member: dict[str, list] = {}
    for r in events.collect():
        by_member.setdefault(r["email"], []).append(r)
    for email, rows in by_member.items():
        rows.sort(key=lambda r: (r["ts"], r["source_seq"]))
        last = None
        for r in rows:
            if r["flag"]:
                last = r["source_seq"]
            assert got_rows[(email, r["source_seq"])] == last


def test_next_anchor_after_matches_brute_force(events):
    df = events.withColumn("t_us", F.unix_micros(F.col("ts").cast("timestamp")))
    got = next_anchor_after(df, ["email"], "t_us", "flag", "t_us", "nxt")
    got_rows = {(r["email"], r["source_seq"]): r["nxt"] for r in got.collect()}
    rows = df.collect()
    for r in rows:
        later = [o["t_us"] for o in rows if o["email"] == r["email"] and o["flag"] and o["t_us"] > r["t_us"]]
        assert got_rows[(r["email"], r["source_seq"])] == (min(later) if later else None)


def test_key_aggregates_attach_whole_member_values(events):
    got = key_aggregates(events, ["email"], {"first_seq": F.min("source_seq"), "flags": F.count_if("flag")})
    want = events.select(
        "*",
        F.min("source_seq").over(Window.partitionBy("email")).alias("first_seq"),
        F.count_if("flag").over(Window.partitionBy("email")).alias("flags"),
    )
    cols = ["email", "source_seq", "first_seq", "flags"]
    assert _collect(got, cols) == _collect(want, cols)


def test_only_members_with_a_large_share_of_rows_are_split(spark):
    rows = spark.range(3000).select(F.when(F.col("id") < 1500, "desk").otherwise(F.concat(F.lit("m"), F.col("id") % 100)).alias("email"))
    assert busy_members(rows) == ["desk"]


def test_a_member_split_in_one_table_is_split_in_all(events):
    first, second = split_alike("ts", split_busy(events, "ts", ["hot@example.org"]), split_busy(events, "ts", []))
    assert _collect(first, ["source_seq", BUCKET]) == _collect(second, ["source_seq", BUCKET])


def test_rows_partitioned_by_member_are_not_shuffled_again(spark, events, tmp_path):
    split_busy(events, "ts", ["hot@example.org"]).write.parquet(str(tmp_path / "events"))
    rows = spark.read.parquet(str(tmp_path / "events")).repartition("email", BUCKET)
    once = ordered_within(rows, ["email"], ["ts", "source_seq"], number="n")
    twice = ordered_within(once, ["email"], ["ts", "source_seq"], leads={"next_ts": "ts"})
    plan = twice._jdf.queryExecution().executedPlan().toString()
    # Every other exchange is of the split members' rows alone.
    whole = [line for line in plan.splitlines() if "FileScan" in line and "PushedFilters" in line and "Not(EqualTo(month_bucket" not in line]
    assert len(whole) == 1
