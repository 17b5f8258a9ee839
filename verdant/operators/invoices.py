"""Invoice-file inventory from a flattened cloud-folder listing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INVOICE_DATE_PATTERN = r"(20\d{2})[-_](\d{1,2})[-_](\d{1,2})"


def folder_levels(path: Column, levels: int = 4) -> list[Column]:
    """The folders of a path as `levels` columns ('' when fewer; deeper folders
    are joined with '/' into the last level) and the file name."""
    parts = F.split(path, "/")
    parts = F.when(F.get(parts, 0) == "", F.slice(parts, 2, F.size(parts))).otherwise(parts)
    n = F.size(parts)
    folders = F.slice(parts, 1, n - 1)
    cols = [F.coalesce(F.get(folders, i), F.lit("")).alias(f"level{i + 1}") for i in range(levels - 1)]
    rest = F.slice(folders, levels, F.greatest(F.size(folders) - (levels - 1), F.lit(1)))
    cols.append(F.when(F.size(folders) >= levels, F.array_join(rest, "/")).otherwise(F.lit("")).alias(f"level{levels}"))
    cols.append(F.element_at(parts, -1).alias("file_name"))
    return cols


def invoice_date(file_name: Column) -> Column:
    """First 20yy-m-d (or with '_') in the name as a date; null if absent or invalid."""
    parts = [F.regexp_extract(file_name, INVOICE_DATE_PATTERN, i) for i in (1, 2, 3)]
    text = F.concat_ws("-", parts[0], F.lpad(parts[1], 2, "0"), F.lpad(parts[2], 2, "0"))
    return F.when(file_name.rlike(INVOICE_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def payment_status(file_name: Column) -> Column:
    name = F.lower(file_name)
    qb, paid = name.contains("qb"), name.contains("paid")
    return (
        F.when(qb & paid, "contains both QB and paid")
        .when(qb, "contains QB")
        .when(paid, "contains paid")
        .otherwise("unaccounted")
    )


def invoice_inventory(files: DataFrame) -> DataFrame:
    """Every file with four folder levels, its invoice date and payment status."""
    split = files.select("entry_id", *folder_levels(F.col("path_display")), "modified")
    return split.select(
        "entry_id",
        "level1",
        "level2",
        "level3",
        "level4",
        "file_name",
        "modified",
        invoice_date(F.col("file_name")).alias("invoice_date"),
        payment_status(F.col("file_name")).alias("pay_status"),
    )
