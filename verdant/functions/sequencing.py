"""Per-member sequencing that stays balanced when one member holds a large share of rows.

A plain ``Window.partitionBy("email")`` sends every row of a member to one task;
the shared front-desk account alone holds about a tenth of all activity, and a
single key may hold far more at scale. Rows therefore carry a time bucket. Busy
members' rows are split by day (``split_busy``), and everyone else's share the one
bucket ``WHOLE``. The helpers do the ordered work inside each (member, bucket)
partition, and only the split members' buckets are stitched together, through a
summary with one row per member and bucket. Results equal those of the
whole-member window.

Any bucket will do that is monotone in the ordering: every row of an earlier
bucket sorts before every row of a later one. Rows that are partitioned by
(member, bucket) once stay so through any number of these helpers.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "month_bucket"
#: The bucket of all rows of a member who is not split.
WHOLE = date(1600, 1, 1)
#: Members with more than this part of all rows are split, so there are at most a thousand.
BUSY_SHARE = 0.001


def busy_members(rows: DataFrame) -> list[str]:
    """Members with a large share of the rows; a few names, however many rows there are."""
    counts = rows.groupBy("email").agg(F.count(F.lit(1)).alias("n"))
    least = F.greatest(F.lit(1000), rows.agg(F.count(F.lit(1))).scalar() * BUSY_SHARE)
    return sorted(r["email"] for r in counts.filter(F.col("email").isNotNull() & (F.col("n") > least)).collect())


def split_members(*tables: DataFrame) -> list[str]:
    """Members whose rows are split in any of the tables."""
    found: set[str] = set()
    for table in tables:
        found.update(r["email"] for r in table.filter(F.col(BUCKET) != F.lit(WHOLE)).select("email").distinct().collect())
    return sorted(found)


def split_busy(rows: DataFrame, time: str, busy: Collection[str]) -> DataFrame:
    """Bucket busy members' rows by the day of `time`, and leave all others' whole; rows without a time get no bucket."""
    return rows.withColumn(BUCKET, F.when(F.col("email").isin(list(busy)), F.to_date(time)).when(F.col(time).isNotNull(), F.lit(WHOLE)))


def split_alike(time: str, *tables: DataFrame) -> list[DataFrame]:
    """Bucket tables that are to be combined by the same members: whoever is split in one is split in all."""
    busy = split_members(*tables)
    return [split_busy(table, time, busy) for table in tables]


def bucket_at(time: str) -> Column:
    """The bucket of a row made from a bucketed one, at another time of the same member."""
    return F.when(F.col(BUCKET) == F.lit(WHOLE), F.lit(WHOLE)).otherwise(F.to_date(time))


def _split(df: DataFrame, bucket: str) -> DataFrame:
    return df.filter(F.col(bucket) != F.lit(WHOLE))


def _ordered_struct(order: Sequence[str], values: Sequence[str]) -> Column:
    fields = [F.col(c).alias(f"o{i}") for i, c in enumerate(order)]
    fields += [F.col(v).alias(f"v{j}") for j, v in enumerate(values)]
    return F.struct(*fields)


def ordered_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: str = BUCKET,
    number: str | None = None,
    number_base: int = 0,
    leads: Mapping[str, str] | None = None,
    total: str | None = None,
) -> DataFrame:
    """Row number, next-row values and row count per key, computed bucket by bucket.

    number: name of the row-number column (starting at ``number_base``) in ``order``.
    leads: output name -> column whose value on the next row (null on the last row).
    total: name of a column holding the key's row count.
    """
    leads = dict(leads or {})
    lead_values = list(dict.fromkeys(leads.values()))
    df = df.dropna(subset=[*keys, bucket])
    stats = _split(df, bucket).groupBy(*keys, bucket).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(_ordered_struct(order, lead_values)).alias("_first"),
    )
    across = Window.partitionBy(*keys).orderBy(bucket)
    stats = stats.select(
        *keys,
        bucket,
        F.coalesce(
            F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__offset"),
        F.lead("_first").over(across).alias("__next"),
        F.sum("_n").over(Window.partitionBy(*keys)).alias("__total"),
    )
    out = df.join(stats, [*keys, bucket], "left")
    inside = Window.partitionBy(*keys, bucket).orderBy(*order)
    cols = {}
    if number:
        cols[number] = (F.row_number().over(inside) - 1 + F.coalesce("__offset", F.lit(0)) + F.lit(number_base)).cast("bigint")
    if leads:
        is_last = F.lead(F.lit(1)).over(inside).isNull()
        for name, value in leads.items():
            j = lead_values.index(value)
            cols[name] = F.when(is_last, F.col("__next")[f"v{j}"]).otherwise(F.lead(value).over(inside))
    if total:
        cols[total] = F.coalesce("__total", F.count(F.lit(1)).over(Window.partitionBy(*keys, bucket))).cast("bigint")
    return out.withColumns(cols).drop("__offset", "__next", "__total")


def key_aggregates(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column], bucket: str = BUCKET
) -> DataFrame:
    """Attach whole-key aggregates to every row without moving rows off their bucket.

    Split keys are aggregated per key, and the result is spread to the key's
    (key, bucket) pairs and joined back on them.
    """
    df = df.dropna(subset=[*keys, bucket])
    split = _split(df, bucket)
    per_key = split.groupBy(*keys).agg(*[a.alias(f"_split_{n}") for n, a in aggregates.items()])
    spread = split.select(*keys, bucket).distinct().join(per_key, list(keys))
    inside = Window.partitionBy(*keys, bucket)
    values = {
        n: F.when(F.col(bucket) == F.lit(WHOLE), a.over(inside)).otherwise(F.col(f"_split_{n}")) for n, a in aggregates.items()
    }
    return df.join(spread, [*keys, bucket], "left").withColumns(values).drop(*[f"_split_{n}" for n in aggregates])


def carry_last_anchor(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    is_anchor: str,
    payload: Sequence[str],
    out: str,
    bucket: str = BUCKET,
) -> DataFrame:
    """For every row, the payload of the last anchor row at or before it in ``order``.

    Rows flagged by the boolean column ``is_anchor`` are anchors. The result is a
    struct column ``out`` with the payload fields (null when no anchor precedes).
    This is an as-of join written as one ordered pass.
    """
    anchor_struct = F.when(F.col(is_anchor), _ordered_struct(order, payload))
    df = df.dropna(subset=[*keys, bucket])
    stats = (
        _split(df, bucket)
        .groupBy(*keys, bucket)
        .agg(F.max(anchor_struct).alias("_last"))
        .select(
            *keys,
            bucket,
            F.last("_last", ignorenulls=True)
            .over(Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1))
            .alias("_before"),
        )
    )
    inside = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    found = F.coalesce(F.last(anchor_struct, ignorenulls=True).over(inside), F.col("_before"))
    fields = [found[f"v{j}"].alias(p) for j, p in enumerate(payload)]
    return (
        df.join(stats, [*keys, bucket], "left")
        .withColumn(out, F.when(found.isNotNull(), F.struct(*fields)))
        .drop("_before")
    )


def next_anchor_after(
    df: DataFrame,
    keys: Sequence[str],
    time_micros: str,
    is_anchor: str,
    value: str,
    out: str,
    bucket: str = BUCKET,
) -> DataFrame:
    """For every row, the smallest anchor ``value`` whose time is strictly later.

    ``time_micros`` is a numeric time key; ``value`` must increase with it.
    """
    anchor_value = F.when(F.col(is_anchor), F.col(value))
    df = df.dropna(subset=[*keys, bucket])
    stats = (
        _split(df, bucket)
        .groupBy(*keys, bucket)
        .agg(F.min(anchor_value).alias("_first"))
        .select(
            *keys,
            bucket,
            F.min("_first")
            .over(Window.partitionBy(*keys).orderBy(bucket).rowsBetween(1, Window.unboundedFollowing))
            .alias("_after"),
        )
    )
    inside = Window.partitionBy(*keys, bucket).orderBy(time_micros).rangeBetween(1, Window.unboundedFollowing)
    return (
        df.join(stats, [*keys, bucket], "left")
        .withColumn(out, F.coalesce(F.min(anchor_value).over(inside), F.col("_after")))
        .drop("_after")
    )


def running_max(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, out: str, bucket: str = BUCKET) -> DataFrame:
    """For every row, the largest `value` of the rows of its key at or before it in ``order``."""
    df = df.dropna(subset=[*keys, bucket])
    earlier = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    stats = _split(df, bucket).groupBy(*keys, bucket).agg(F.max(value).alias("_max")).select(*keys, bucket, F.max("_max").over(earlier).alias("_before"))
    inside = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.join(stats, [*keys, bucket], "left").withColumn(out, F.greatest(F.max(value).over(inside), "_before")).drop("_before")
