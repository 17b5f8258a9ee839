"""Exports read straight from the CRM's database instead of from files.

The reader splits the query into ranges of a numeric key, so each task reads
one range over its own connection; without a key the whole result would come
through one task. Credentials come from the caller (for example a secret
store), never from this package.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from verdant.sources.schemas import REQUIRED, require_columns


# The unique numeric id of each export, used to split database reads.
EXPORT_IDS = {
    "activity_log": "source_seq",
    "activity_update": "source_seq",
    "shop_visits": "source_seq",
    "contact_directory": "contact_id",
    "member_roster": "contact_id",
    "membership_records": "membership_id",
    "payment_failures": "contribution_id",
    "activations": "activation_id",
    "file_listing": "entry_id",
}


def read_query(
    spark: SparkSession,
    url: str,
    query: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Rows of `query` (a table name or a parenthesised SELECT with an alias),
    read in `num_partitions` ranges of `partition_column` between the bounds.
    Rows outside the bounds still land in the first or last range."""
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", query)
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lower_bound))
        .option("upperBound", str(upper_bound))
        .option("numPartitions", str(num_partitions))
        .option("fetchsize", "10000")
    )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def read_export_query(spark: SparkSession, url: str, kind: str, query: str, num_partitions: int, **properties: str) -> DataFrame:
    """An export of a known kind read from the database, split on its unique
    export id (``source_seq`` and the like), with the same column check as the
    file reader. The flow sheet has a fixed size and no id, so it is read whole."""
    if kind not in EXPORT_IDS:
        whole = spark.read.format("jdbc").option("url", url).option("query", query).options(**properties).load()
        return require_columns(whole, REQUIRED[kind], f"{kind} from the database")
    key = EXPORT_IDS[kind]
    bounds = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM ({query}) q")
        .options(**properties)
        .load()
        .first()
    )
    lo, hi = (bounds["lo"] or 0), (bounds["hi"] or 0)
    df = read_query(spark, url, f"({query}) export_rows", key, int(lo), int(hi) + 1, num_partitions, properties)
    return require_columns(df, REQUIRED[kind], f"{kind} from the database")
