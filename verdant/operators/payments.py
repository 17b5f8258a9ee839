"""Failed-payment follow-up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERSON = ("donor_email", "donor_name", "donor_phone", "financial_type")


def payment_failure_summary(failures: DataFrame) -> DataFrame:
    """Per person and financial type (null values form their own groups): latest
    failure, the failed amounts in (date_received, contribution_id) order, count."""
    item = F.struct("date_received", "contribution_id", "amount")
    return failures.groupBy(*PERSON).agg(
        F.max("date_received").alias("latest_failure"),
        F.transform(F.array_sort(F.collect_list(item)), lambda x: x["amount"]).alias("amounts"),
        F.count(F.lit(1)).alias("failures"),
    )


def payment_followup(summary: DataFrame, activations: DataFrame) -> DataFrame:
    """People whose latest failure has no activation on or after its day."""
    latest = activations.filter(F.col("email").isNotNull()).groupBy("email").agg(
        F.max("start_date").alias("activation_date")
    )
    joined = summary.join(latest, summary.donor_email == latest.email, "left").drop("email")
    return joined.filter(
        F.col("activation_date").isNull() | (F.to_date("latest_failure") > F.col("activation_date"))
    ).select(*PERSON, "latest_failure", "amounts", "failures", "activation_date")
