"""Side jobs and report jobs: the shop log, contacts, CRM reports, the flow
sheet and the file listing, and the three dated exports (monthly flows,
trial outreach list, payment follow-up) plus the invoice inventory.

Each job validates its inputs, writes its tables to the store (cutting
lineage for everything that reads them) and returns the written result.
Results are reused within a session for the same inputs.
"""

from __future__ import annotations

import hashlib
import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from verdant.functions.rules import AS_OF
from verdant.functions.sequencing import BUCKET
from verdant.operators import flows, invoices, lifecycle, payments, population, shopping
from verdant.plans.refresh import RefreshTables
from verdant.sources import ingest
from verdant.sources.schemas import read_export
from verdant.sources.store import TableStore, input_fingerprint

JOB_VERSION = "1"
logger = logging.getLogger(__name__)


def _cached(store: TableStore, table: str, fp: str, build) -> DataFrame:
    """Read `table` if its current version was made from `fp`, else build, write
    and publish it."""
    if store.find(table, fp):
        return store.read(table)
    path = build()
    store.publish(table, path, fp)
    return store.read_path(path)


def _fp(spark: SparkSession, paths: list[str], **params) -> str:
    return input_fingerprint(spark, paths, {"version": JOB_VERSION, **params})


def export_dated_csv(df: DataFrame, folder: str, name: str, as_of: datetime = AS_OF) -> str:
    """Write a report as CSV with a header into ``<folder>/<name>_<yyyymmdd>``.

    Nested columns are written as JSON text."""
    flat = df.select(
        *[
            F.to_json(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, (ArrayType, MapType, StructType))
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )
    path = f"{folder.rstrip('/')}/{name}_{as_of:%Y%m%d}"
    flat.write.mode("overwrite").option("header", True).csv(path)
    return path


def daily_series_table(spark: SparkSession, journey: DataFrame, version: str, store: TableStore | None = None) -> DataFrame:
    """Daily head counts over the journey of one history version, written as a table
    and reused for that version."""
    store = store or TableStore.for_session(spark)
    fp = hashlib.sha256(f"{version}|daily|{JOB_VERSION}".encode()).hexdigest()[:24]
    table = f"daily_series_{fp}"
    return _cached(store, table, fp, lambda: store.write(population.daily_member_counts(journey), table))


def member_day_table(spark: SparkSession, journey: DataFrame, version: str, store: TableStore | None = None) -> DataFrame:
    """The member-day table of one history version, written once for later queries."""
    store = store or TableStore.for_session(spark)
    fp = hashlib.sha256(f"{version}|days|{JOB_VERSION}".encode()).hexdigest()[:24]
    return _cached(store, f"member_days_{fp}", fp, lambda: store.write(population.member_days(journey), f"member_days_{fp}"))


def stage_timeline_table(spark: SparkSession, journey: DataFrame, types: DataFrame, version: str, store: TableStore | None = None) -> DataFrame:
    """Everyone's stages of membership in one history version, written once for later queries."""
    store = store or TableStore.for_session(spark)
    fp = hashlib.sha256(f"{version}|stages|{JOB_VERSION}".encode()).hexdigest()[:24]
    return _cached(store, f"stages_{fp}", fp, lambda: store.write(lifecycle.stage_timeline(journey, types), f"stages_{fp}"))


def shop_table(spark: SparkSession, path: str, as_of: datetime = AS_OF, store: TableStore | None = None) -> DataFrame:
    """The store-visit table: keyed rows stamped with the ingest time, partitioned by month."""
    store = store or TableStore.for_session(spark)
    fp = _fp(spark, [path], kind="shop", as_of=as_of)
    raw = read_export(spark, path, "shop_visits")

    def build() -> str:
        out = store.write(ingest.clean_shop_log(raw, as_of), f"shop_{fp}", partition_by=[BUCKET], cluster_by=["email"])
        store.publish(f"shop_{fp}_rejected", store.write(ingest.shop_rejects_count(raw), f"shop_{fp}_rejected"), fp)
        return out

    return _cached(store, f"shop_{fp}", fp, build)


def contacts_table(spark: SparkSession, path: str, store: TableStore | None = None) -> DataFrame:
    """One contact per member e-mail; e-mails shared by several contacts are
    written alongside as a report."""
    store = store or TableStore.for_session(spark)
    fp = _fp(spark, [path], kind="contacts")
    raw = read_export(spark, path, "contact_directory")

    def build() -> str:
        store.publish(f"contacts_{fp}_shared", store.write(ingest.shared_contact_emails(raw), f"contacts_{fp}_shared"), fp)
        return store.write(ingest.clean_contacts(raw), f"contacts_{fp}")

    return _cached(store, f"contacts_{fp}", fp, build)


REPORT_KINDS = ("member_roster", "membership_records", "payment_failures", "activations")


def report_table(spark: SparkSession, path: str, kind: str, store: TableStore | None = None) -> DataFrame:
    """A CRM report with trimmed cells, normalised e-mails and typed dates."""
    store = store or TableStore.for_session(spark)
    fp = _fp(spark, [path], kind=kind)
    raw = read_export(spark, path, kind)
    normalised = ingest.normalize_memberships(raw) if kind == "membership_records" else ingest.normalize_report(raw)
    return _cached(store, f"report_{kind}_{fp}", fp, lambda: store.write(normalised, f"report_{kind}_{fp}"))


@dataclass(frozen=True)
class FlowMatrix:
    cells: DataFrame
    categories: list[str]
    duplicates: DataFrame


def flow_matrix(spark: SparkSession, path: str, store: TableStore | None = None) -> FlowMatrix:
    """The validated flow-category sheet as a long table, its categories in sheet order, and the
    state pairs that it lists more than once, both written; a repeated pair is also logged."""
    store = store or TableStore.for_session(spark)
    raw = read_export(spark, path, "flow_matrix")
    categories = ingest.flow_matrix_categories(raw)
    if not categories:
        raise ValueError(f"flow sheet at {path} has no category columns")
    fp = _fp(spark, [path], kind="flow_matrix")
    cells, repeated = f"flow_matrix_{fp}", f"flow_matrix_{fp}_repeated"

    def build() -> str:
        pairs = store.publish(repeated, store.write(ingest.flow_matrix_duplicates(raw), repeated), fp)
        if not store.read_path(pairs.path).isEmpty():
            logger.warning("the flow sheet at %s lists state pairs more than once; see %s", path, pairs.path)
        return store.write(ingest.clean_flow_matrix(raw), cells)

    return FlowMatrix(_cached(store, cells, fp, build), categories, store.read(repeated))


@dataclass(frozen=True)
class MonthlyFlows:
    totals: DataFrame
    orphans: DataFrame
    export_path: str


def monthly_account_flows_job(
    spark: SparkSession,
    journey: DataFrame,
    matrix_path: str,
    first_month: str,
    last_month: str,
    as_of: datetime = AS_OF,
    store: TableStore | None = None,
) -> MonthlyFlows:
    """Month-end flow totals for the months given, orphan pairs as a side table,
    and the totals exported as a dated CSV."""
    store = store or TableStore.for_session(spark)
    matrix = flow_matrix(spark, matrix_path, store)
    ends = flows.month_ends(first_month, last_month)
    transitions_path = store.write(flows.state_transitions(journey, ends), "flow_transitions")
    transitions = store.read_path(transitions_path)
    totals = flows.account_flows(transitions, matrix.cells, matrix.categories, ends)
    totals_path = store.write(totals.coalesce(1), "monthly_flows")
    orphans_path = store.write(flows.orphan_transitions(transitions, matrix.cells), "flow_orphans")
    written = store.read_path(totals_path).orderBy("month_end")
    export = export_dated_csv(written, f"{store.root}/exports", "monthly_flows", as_of)
    return MonthlyFlows(written, store.read_path(orphans_path), export)


@dataclass(frozen=True)
class Outreach:
    habits: DataFrame
    targets: DataFrame
    export_path: str


def trial_outreach_job(
    spark: SparkSession,
    types: DataFrame,
    shop_path: str,
    contacts_path: str,
    as_of: datetime = AS_OF,
    store: TableStore | None = None,
) -> Outreach:
    """Shopping habits per trial and the outreach list, written and exported."""
    store = store or TableStore.for_session(spark)
    shop = shop_table(spark, shop_path, as_of, store)
    contacts = contacts_table(spark, contacts_path, store)
    types_files = hashlib.sha256("|".join(sorted(types.inputFiles())).encode()).hexdigest()[:12]
    fp = input_fingerprint(spark, [shop_path, contacts_path], {"as_of": as_of, "version": JOB_VERSION, "types": types_files})
    habits = _cached(
        store, "trial_habits", fp, lambda: store.write(shopping.trial_shopping_habits(types, shop), "trial_habits")
    )
    targets = _cached(
        store,
        "trial_targets",
        fp,
        lambda: store.write(shopping.trial_outreach_targets(habits, contacts, as_of), "trial_targets"),
    )
    export = export_dated_csv(targets, f"{store.root}/exports", "trial_targets", as_of)
    return Outreach(habits, targets, export)


def payment_followup_job(
    spark: SparkSession, failures_path: str, activations_path: str, as_of: datetime = AS_OF, store: TableStore | None = None
) -> tuple[DataFrame, DataFrame, str]:
    """Failed-payment summary and the follow-up list, exported as a dated CSV."""
    store = store or TableStore.for_session(spark)
    failures = report_table(spark, failures_path, "payment_failures", store)
    activations = report_table(spark, activations_path, "activations", store)
    summary = payments.payment_failure_summary(failures)
    followup_path = store.write(payments.payment_followup(summary, activations), "payment_followup")
    followup = store.read_path(followup_path)
    export = export_dated_csv(followup, f"{store.root}/exports", "payment_followup", as_of)
    return summary, followup, export


def invoice_inventory_job(spark: SparkSession, listing_path: str, store: TableStore | None = None) -> DataFrame:
    """Every invoice file of the listing (all pages) with folders, date and status."""
    store = store or TableStore.for_session(spark)
    fp = _fp(spark, [listing_path], kind="invoices")
    raw = read_export(spark, listing_path, "file_listing")
    inventory = invoices.invoice_inventory(ingest.listing_files(raw))
    return _cached(store, "invoice_inventory", fp, lambda: store.write(inventory, "invoice_inventory"))


def lapsed_shoppers_job(
    spark: SparkSession, tables: RefreshTables, shop_path: str, contacts_path: str, as_of: datetime = AS_OF, store: TableStore | None = None
) -> tuple[DataFrame, str]:
    """The call list of lapsed members who still shop, written and exported as a dated CSV."""
    store = store or TableStore.for_session(spark)
    shop, contacts = shop_table(spark, shop_path, as_of, store), contacts_table(spark, contacts_path, store)
    path = store.write(shopping.lapsed_shoppers(tables.journey, tables.types, shop, contacts), "lapsed_shoppers")
    found = store.read_path(path)
    return found, export_dated_csv(found, f"{store.root}/exports", "lapsed_shoppers", as_of)


def shopper_summary_table(spark: SparkSession, shop_path: str, as_of: datetime = AS_OF, store: TableStore | None = None) -> DataFrame:
    """Sketches of the shoppers of each day and of blocks of days, written once for each visit log."""
    store = store or TableStore.for_session(spark)
    name = f"shopper_summaries_{_fp(spark, [shop_path], as_of=as_of)}"
    shop = shop_table(spark, shop_path, as_of, store)
    return _cached(store, name, name, lambda: store.write(shopping.shopper_summaries(shop), name))
