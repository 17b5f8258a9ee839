"""Declared input schemas of the raw exports and validation on read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ACTIVITY_COLUMNS = (
    "source_seq",
    "target_name",
    "source_email",
    "target_email",
    "assignee_name",
    "activity_type",
    "subject",
    "activity_date",
    "activity_status",
)
SHOP_COLUMNS = (
    "source_seq",
    "target_name",
    "target_email",
    "activity_type",
    "subject",
    "activity_date",
    "activity_status",
)
CONTACT_COLUMNS = ("contact_id", "contact_name", "first_name", "last_name", "email", "phone")
ROSTER_COLUMNS = (
    "contact_id",
    "contact_name",
    "first_name",
    "last_name",
    "membership_type",
    "email",
    "start_date",
    "end_date",
    "join_date",
)
MEMBERSHIP_COLUMNS = (
    "membership_id",
    "email",
    "membership_type",
    "status",
    "start_date",
    "end_date",
    "date_received",
)
FAILURE_COLUMNS = (
    "contribution_id",
    "donor_email",
    "donor_name",
    "donor_phone",
    "financial_type",
    "date_received",
    "amount",
)
ACTIVATION_COLUMNS = ("activation_id", "email", "contact_name", "start_date")
LISTING_COLUMNS = (
    "entry_id",
    "page_no",
    "cursor",
    "has_more",
    "tag",
    "name",
    "path_lower",
    "path_display",
    "client_modified",
)
STAFF_COLUMNS = ("account_id", "email", "kind")
FLOW_MATRIX_STATE_COLUMNS = ("curr_activity_calc", "prev_activity_calc")

REQUIRED = {
    "activity_log": ACTIVITY_COLUMNS,
    "activity_update": ACTIVITY_COLUMNS,
    "activity_next": ACTIVITY_COLUMNS,
    "shop_visits": SHOP_COLUMNS,
    "contact_directory": CONTACT_COLUMNS,
    "member_roster": ROSTER_COLUMNS,
    "membership_records": MEMBERSHIP_COLUMNS,
    "payment_failures": FAILURE_COLUMNS,
    "activations": ACTIVATION_COLUMNS,
    "file_listing": LISTING_COLUMNS,
    "flow_matrix": FLOW_MATRIX_STATE_COLUMNS,
    "staff_accounts": STAFF_COLUMNS,
}


class SchemaError(ValueError):
    """An input lacks columns the job needs."""


def require_columns(df: DataFrame, columns: tuple[str, ...], what: str) -> DataFrame:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise SchemaError(f"{what} lacks required columns: {', '.join(missing)}")
    return df


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_export(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read one raw export and check it has the columns of its kind."""
    return require_columns(spark.read.parquet(path), REQUIRED[kind], f"{kind} at {path}")


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the export called `name` from a folder of exports."""
    return read_export(spark, table_path(root, name), name)
