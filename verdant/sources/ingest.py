"""Cleaning of the raw exports into typed, keyed tables.

Each function takes raw DataFrames (already checked by ``schemas``) and
returns lazy DataFrames; the jobs in ``verdant.plans`` decide what to write.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from verdant.functions.expressions import clean_text, member_key, month_start, parse_minute_time, ts_lit
from verdant.functions.rules import AS_OF
from verdant.functions.sequencing import BUCKET
from verdant.sources.schemas import FLOW_MATRIX_STATE_COLUMNS

ACTIVITY_OUTPUT = (
    "source_seq",
    "email",
    "target_name",
    "activity_type",
    "subject",
    "activity_ts",
    "activity_status",
)


def with_activity_checks(raw: DataFrame) -> DataFrame:
    email = F.coalesce(member_key("target_email"), member_key("source_email"))
    return raw.withColumns({"email": email, "activity_ts": parse_minute_time("activity_date")})


def clean_activity(raw: DataFrame) -> DataFrame:
    """Rows of a CRM activity export that have a member key and a valid minute time.

    The member is the target e-mail, else the source e-mail, trimmed and
    lower-cased. Exact repeats are kept; deduplication comes later. The result
    carries a month bucket column used to partition the per-member work.
    """
    checked = with_activity_checks(raw)
    kept = checked.filter(F.col("email").isNotNull() & F.col("activity_ts").isNotNull())
    return kept.select(
        "source_seq",
        "email",
        clean_text("target_name").alias("target_name"),
        "activity_type",
        "subject",
        "activity_ts",
        "activity_status",
        month_start("activity_ts").alias(BUCKET),
    )


def activity_rejects(raw: DataFrame) -> DataFrame:
    """Rows that clean_activity refuses, with the reason and the raw date text."""
    checked = with_activity_checks(raw)
    reason = F.when(F.col("email").isNull(), F.lit("no_member")).when(
        F.col("activity_ts").isNull(), F.lit("bad_date")
    )
    return (
        checked.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select("source_seq", "reason", F.col("activity_date").alias("raw_date"))
    )


def ingest_counts(raw: DataFrame, kept: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row of input, kept and rejected counts; no row is checked again for it."""
    tables = {"input_rows": raw, "kept_rows": kept, "rejected_rows": rejected}
    counts = [table.agg(F.count(F.lit(1))).scalar().alias(name) for name, table in tables.items()]
    return raw.sparkSession.range(1).select(*counts)


def clean_shop_log(raw: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    """Store visits with a member key, stamped with the ingest time."""
    return raw.withColumn("email", member_key("target_email")).filter(F.col("email").isNotNull()).select(
        "source_seq",
        "email",
        F.trim("target_name").alias("target_name"),
        "subject",
        F.col("activity_date").cast("timestamp_ntz").alias("visit_ts"),
        "activity_status",
        ts_lit(as_of).alias("ingest_date"),
        month_start("activity_date").alias(BUCKET),
    )


def shop_rejects_count(raw: DataFrame) -> DataFrame:
    return raw.agg(F.count_if(member_key("target_email").isNull()).alias("rejected_rows"))


def clean_contacts(raw: DataFrame) -> DataFrame:
    """One contact per member e-mail: the one with the smallest contact_id."""
    keyed = raw.withColumn("email", member_key("email")).filter(F.col("email").isNotNull())
    best = keyed.groupBy("email").agg(
        F.min(
            F.struct(
                "contact_id",
                clean_text("contact_name").alias("contact_name"),
                clean_text("first_name").alias("first_name"),
                clean_text("last_name").alias("last_name"),
                clean_text("phone").alias("phone"),
            )
        ).alias("c")
    )
    return best.select("email", "c.contact_id", "c.contact_name", "c.first_name", "c.last_name", "c.phone")


def shared_contact_emails(raw: DataFrame) -> DataFrame:
    """E-mails held by more than one contact."""
    keyed = raw.withColumn("email", member_key("email")).filter(F.col("email").isNotNull())
    return keyed.groupBy("email").agg(F.count(F.lit(1)).alias("contacts")).filter(F.col("contacts") > 1)


EMAIL_COLUMNS = ("email", "donor_email")


def normalize_report(raw: DataFrame, date_text_columns: tuple[str, ...] = ()) -> DataFrame:
    """Trim every string cell (empty becomes null), lower-case e-mail columns and
    parse the listed text columns as yyyy-MM-dd dates. Rows are never dropped."""
    cols = []
    for field in raw.schema.fields:
        name = field.name
        if name in date_text_columns:
            text = clean_text(name)
            cols.append(
                F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd")).alias(name)
            )
        elif name in EMAIL_COLUMNS:
            cols.append(member_key(name).alias(name))
        elif isinstance(field.dataType, StringType):
            cols.append(clean_text(name).alias(name))
        else:
            cols.append(F.col(name))
    return raw.select(*cols)


def normalize_memberships(raw: DataFrame) -> DataFrame:
    out = normalize_report(raw, date_text_columns=("end_date",))
    return out.withColumns(
        {
            "start_date": F.col("start_date").cast("timestamp_ntz"),
            "date_received": F.col("date_received").cast("timestamp_ntz"),
        }
    )


def _state_of(cell: str):
    runs = F.filter(F.regexp_extract_all(F.col(cell), F.lit(r"([a-zA-Z0-9_ ]+)"), 1), lambda r: F.trim(r) != "")
    return F.trim(F.try_element_at(runs, F.lit(-1)))


def flow_matrix_categories(raw: DataFrame) -> list[str]:
    """Category columns of the flow spreadsheet, in sheet order."""
    return [c for c in raw.columns if c not in FLOW_MATRIX_STATE_COLUMNS]


def flow_matrix_cells(raw: DataFrame) -> DataFrame:
    """Long (curr_state, prev_state, category, weight) rows, one per sheet cell."""
    categories = flow_matrix_categories(raw)
    states = raw.select(
        _state_of("curr_activity_calc").alias("curr_state"),
        _state_of("prev_activity_calc").alias("prev_state"),
        *[
            F.when(F.trim(F.col(c).cast("string")) == "1", F.lit(1)).otherwise(F.lit(0)).alias(c)
            for c in categories
        ],
    )
    return states.unpivot(["curr_state", "prev_state"], categories, "category", "weight")


def clean_flow_matrix(raw: DataFrame) -> DataFrame:
    """The flow-category sheet as a clean long table; a pair listed twice keeps
    the largest weight once."""
    return (
        flow_matrix_cells(raw)
        .groupBy("curr_state", "prev_state", "category")
        .agg(F.max("weight").cast("int").alias("weight"))
    )


def flow_matrix_duplicates(raw: DataFrame) -> DataFrame:
    """State pairs listed more than once in the sheet."""
    pairs = raw.select(_state_of("curr_activity_calc").alias("curr_state"), _state_of("prev_activity_calc").alias("prev_state"))
    return pairs.groupBy("curr_state", "prev_state").agg(F.count(F.lit(1)).alias("occurrences")).filter(
        F.col("occurrences") > 1
    )


ISO_Z_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2}(?:\.\d{1,6})?)Z$"


def parse_iso_z(c: str):
    col = F.col(c)
    part = [F.regexp_extract(col, ISO_Z_PATTERN, i) for i in range(1, 7)]
    return F.when(
        col.rlike(ISO_Z_PATTERN),
        F.try_make_timestamp_ntz(
            *[p.cast("int") for p in part[:5]], part[5].cast("decimal(8,6)")
        ),
    )


def listing_files(raw: DataFrame) -> DataFrame:
    """Files of a flattened cloud-folder listing (all pages); folders are dropped."""
    return raw.filter(F.col("tag") == "file").select(
        "entry_id", "name", "path_lower", "path_display", parse_iso_z("client_modified").alias("modified")
    )
