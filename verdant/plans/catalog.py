"""Ready-to-run reports: one function per report, each taking a Spark session
and the folder that holds the raw exports (``<root>/<export>.parquet``).

Reports over the refreshed history and journey run the refresh job first;
it publishes its tables to the session's store and is reused by every later
report over the same inputs. Parameters default to the pipeline's run time
``AS_OF``; each function documents its own.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.functions.expressions import member_key
from verdant.functions.rules import AS_OF, CALENDAR_START, DEFAULT_RULES, HISTORY_AS_OF, NEXT_AS_OF, VISITS_START
from verdant.operators import (
    cleaning,
    flows,
    history,
    intervals,
    lifecycle,
    payments,
    population,
    quality,
    retention,
    shopping,
    spells,
    timeseries,
    trial_scores,
    trials,
)
from verdant.operators import journey as journey_ops
from verdant.operators.journey import JOURNEY_COLUMNS, member_journey
from verdant.plans import jobs, refresh
from verdant.plans.refresh import (
    ExtractTables,
    RefreshTables,
    process_extract,
    run_refresh,
)
from verdant.sources import ingest
from verdant.sources.schemas import read_input, table_path
from verdant.sources.store import TableStore, input_fingerprint
from verdant.streaming.activity_merge import announce_extracts, merge_stream
from verdant.streaming.store_traffic import run_store_traffic
from verdant.streaming.visit_standing import run_visit_standing

TYPE_COLUMNS = (
    "email",
    "source_seq",
    "type",
    "type_raw",
    "type_clean",
    "start_dt",
    "lead_date",
    "ingest_date",
    "trial_expiration",
    "latest_trial",
)
STATUS_COLUMNS = TYPE_COLUMNS[:8]


def _extract(spark: SparkSession, root: str, name: str) -> ExtractTables:
    return process_extract(spark, table_path(root, name), name, AS_OF, DEFAULT_RULES, TableStore.for_session(spark))


def refreshed(spark: SparkSession, root: str) -> RefreshTables:
    """The refresh job over ``activity_log`` (history) and ``activity_update`` (batch)."""
    return run_refresh(
        spark, table_path(root, "activity_log"), table_path(root, "activity_update"), store=TableStore.for_session(spark)
    )


def journey_of(spark: SparkSession, root: str) -> DataFrame:
    return refreshed(spark, root).journey


def types_of(spark: SparkSession, root: str) -> DataFrame:
    return refreshed(spark, root).types


# --- ingest and cleaning of the history extract ---------------------------------


def ingest_activity_extract(spark: SparkSession, root: str) -> DataFrame:
    """Usable rows of the activity export: member key resolved, minute time parsed."""
    return _extract(spark, root, "activity_log").clean.select(
        "source_seq", "email", "target_name", "activity_type", "subject", "activity_ts", "activity_status"
    )


def activity_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rows the ingest refused, with the reason ('no_member' or 'bad_date')."""
    return _extract(spark, root, "activity_log").rejects


def activity_by_staff_rule(spark: SparkSession, root: str) -> DataFrame:
    """Each activity credited to a member by the list of staff, shared and test accounts."""
    return cleaning.credit_by_account_rule(read_input(spark, root, "activity_log"), read_input(spark, root, "staff_accounts"))


def dedupe_activity(spark: SparkSession, root: str) -> DataFrame:
    clean = _extract(spark, root, "activity_log").clean
    return cleaning.dedupe_activity(clean).select(*cleaning.EVENT_COLUMNS)


def find_collisions(spark: SparkSession, root: str) -> DataFrame:
    clean = _extract(spark, root, "activity_log").clean
    return cleaning.find_collisions(cleaning.dedupe_activity(clean)).select(
        "source_seq", "email", "activity_ts", "activity_type", "subject", "position", "group_size", "from_word", "to_word"
    )


def select_best_transaction(spark: SparkSession, root: str) -> DataFrame:
    clean = _extract(spark, root, "activity_log").clean
    return cleaning.select_best_transaction(cleaning.dedupe_activity(clean)).select(*cleaning.EVENT_COLUMNS)


def classify_type_events(spark: SparkSession, root: str) -> DataFrame:
    events = _extract(spark, root, "activity_log").events
    return cleaning.classify_type_events(events).select("email", "source_seq", "start_dt", "type_raw", "type_clean", "type")


def classify_status_events(spark: SparkSession, root: str) -> DataFrame:
    events = _extract(spark, root, "activity_log").events
    return cleaning.classify_status_events(events).select(
        "email", "source_seq", "start_dt", "type_raw", "type_clean", "type"
    )


def build_type_intervals(spark: SparkSession, root: str) -> DataFrame:
    return _extract(spark, root, "activity_log").types.select(*TYPE_COLUMNS)


def build_status_intervals(spark: SparkSession, root: str) -> DataFrame:
    return _extract(spark, root, "activity_log").statuses.select(*STATUS_COLUMNS)


def build_member_journey(spark: SparkSession, root: str) -> DataFrame:
    """Journey over the history extract alone, run time AS_OF."""
    ex = _extract(spark, root, "activity_log")
    return member_journey(ex.types, ex.statuses).select(*JOURNEY_COLUMNS)


# --- refresh -------------------------------------------------------------------


def refresh_activity_to_journey(spark: SparkSession, root: str) -> DataFrame:
    """The whole refresh job; returns the published journey."""
    return journey_of(spark, root).select(*JOURNEY_COLUMNS)


def merge_type_history(spark: SparkSession, root: str) -> DataFrame:
    return refreshed(spark, root).types.select(*TYPE_COLUMNS)


def merge_status_history(spark: SparkSession, root: str) -> DataFrame:
    return refreshed(spark, root).statuses.select(*STATUS_COLUMNS)


def promotion_gates(spark: SparkSession, root: str) -> DataFrame:
    return refreshed(spark, root).gates


def bootstrap_history(spark: SparkSession, root: str) -> DataFrame:
    """Plan history, status history and journey seeded from the first extract alone, stacked."""
    path = table_path(root, "activity_log")
    tables = refresh.bootstrap_history(spark, path, f"seeded_{input_fingerprint(spark, [path], {})}")
    stacked = [
        tables[part].select(
            F.lit(name).alias("table_name"), "email", "source_seq", "type_raw", F.col(label).alias("label"), "start_dt", "lead_date"
        )
        for part, name, label in (
            ("types", "plan_history", "type_clean"),
            ("statuses", "status_history", "type_clean"),
            ("journey", "journey", "activity_calc"),
        )
    ]
    return stacked[0].unionByName(stacked[1]).unionByName(stacked[2])


def refresh_published_history(spark: SparkSession, root: str) -> DataFrame:
    """The journey after the newest extract is merged into the history already published."""
    production = refreshed(spark, root).production
    version, _ = refresh.merge_next_extract(spark, table_path(root, "activity_next"), "activity_next", production, NEXT_AS_OF)
    return TableStore.for_session(spark).read_path(f"{version}/journey").select(*JOURNEY_COLUMNS)


def journey_changes(spark: SparkSession, root: str) -> DataFrame:
    """What the newest extract changes in the published journey, written for systems fed from it."""
    newest = refresh_published_history(spark, root)
    changes = journey_ops.journey_changes(journey_of(spark, root), AS_OF, newest, NEXT_AS_OF)
    store = TableStore.for_session(spark)
    return store.read_path(store.write(changes, "journey_changes"))


def member_days(spark: SparkSession, root: str) -> DataFrame:
    """The member-day table: each journey row on every midnight that it covers."""
    tables = refreshed(spark, root)
    return jobs.member_day_table(spark, tables.journey, tables.path)


def monthly_churn_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of each plan's active members lost by the next month end."""
    return retention.monthly_churn_rate(journey_of(spark, root), date(2020, 2, 29), date(2025, 7, 31))


# --- population ----------------------------------------------------------------


def daily_member_counts(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: daily active, temporarily inactive, revoked, general-leave and
    winback row counts, 2020-01-01 to the end of the run year, written as the
    daily series table."""
    tables = refreshed(spark, root)
    return jobs.daily_series_table(spark, tables.journey, tables.path)


DEFAULT_SNAPSHOT_DATES = (date(2023, 12, 31), date(2024, 6, 30), date(2024, 12, 31), date(2025, 6, 30))


def head_count_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Daily head counts reported from the history extract that change with the newer one."""
    history = _extract_at(spark, root, "activity_log", HISTORY_AS_OF)
    reported = member_journey(history.types, history.statuses)
    return population.head_count_restatement(reported, journey_of(spark, root), HISTORY_AS_OF.date() - timedelta(days=1))


def daily_lifecycle_stages(spark: SparkSession, root: str) -> DataFrame:
    """How many people are in each stage of membership on each day, trials included."""
    tables = refreshed(spark, root)
    return lifecycle.daily_lifecycle_stages(lifecycle.stage_timeline(tables.journey, tables.types))


def member_profile(spark: SparkSession, root: str) -> DataFrame:
    """The profile table: everything known about each person in one row, written for lists and case reviews."""
    tables = refreshed(spark, root)
    shop, contacts = jobs.shop_table(spark, table_path(root, "shop_visits")), jobs.contacts_table(spark, table_path(root, "contact_directory"))
    roster, failures = (jobs.report_table(spark, table_path(root, kind), kind) for kind in ("member_roster", "payment_failures"))
    timeline = lifecycle.stage_timeline(tables.journey, tables.types)
    store = TableStore.for_session(spark)
    return store.read_path(store.write(lifecycle.member_profile(timeline, tables.types, shop, contacts, roster, failures), "member_profile"))


def snapshot_balances(spark: SparkSession, root: str) -> DataFrame:
    return population.snapshot_balances(journey_of(spark, root), DEFAULT_SNAPSHOT_DATES)


DEFAULT_MIX_DATE = date(2025, 6, 30)


def active_state_mix(spark: SparkSession, root: str) -> DataFrame:
    return population.active_state_mix(journey_of(spark, root), DEFAULT_MIX_DATE)


def weekly_member_levels(spark: SparkSession, root: str) -> DataFrame:
    return population.weekly_member_levels(daily_member_counts(spark, root))


def high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    return population.high_water_mark(daily_member_counts(spark, root))


def series_gaps(spark: SparkSession, root: str) -> DataFrame:
    return population.series_gaps(daily_member_counts(spark, root))


def rolling_signups(spark: SparkSession, root: str) -> DataFrame:
    return population.rolling_signups(journey_of(spark, root), AS_OF)


def monthly_enrollments(spark: SparkSession, root: str) -> DataFrame:
    return population.monthly_enrollments(journey_of(spark, root))


# --- side inputs -------------------------------------------------------------


def merge_raw_activity(spark: SparkSession, root: str) -> DataFrame:
    """Raw activity history consolidated with the newer extract, exact repeats removed."""
    hist = _extract_at(spark, root, "activity_log", HISTORY_AS_OF).clean
    batch = _extract(spark, root, "activity_update").clean
    store = TableStore.for_session(spark)
    path = store.write(history.merge_raw_activity(hist, batch), "raw_activity", partition_by=["month_bucket"], cluster_by=["email"])
    return store.read_path(path).select(*history.RAW_COLUMNS)


def _extract_at(spark: SparkSession, root: str, name: str, as_of) -> ExtractTables:
    return process_extract(spark, table_path(root, name), name, as_of, DEFAULT_RULES, TableStore.for_session(spark))


def backfill_latest_trial(spark: SparkSession, root: str) -> DataFrame:
    return intervals.backfill_latest_trial(types_of(spark, root))


def ingest_shop_log(spark: SparkSession, root: str) -> DataFrame:
    return jobs.shop_table(spark, table_path(root, "shop_visits")).select(
        "source_seq", "email", "target_name", "subject", "visit_ts", "activity_status", "ingest_date"
    )


def ingest_contacts(spark: SparkSession, root: str) -> DataFrame:
    return jobs.contacts_table(spark, table_path(root, "contact_directory"))


def normalize_reports(spark: SparkSession, root: str) -> DataFrame:
    """All four CRM reports are normalised and written; the membership report is returned."""
    for kind in ("member_roster", "payment_failures", "activations"):
        jobs.report_table(spark, table_path(root, kind), kind)
    return jobs.report_table(spark, table_path(root, "membership_records"), "membership_records")


def read_flow_matrix(spark: SparkSession, root: str) -> DataFrame:
    return jobs.flow_matrix(spark, table_path(root, "flow_matrix")).cells


def read_file_listing(spark: SparkSession, root: str) -> DataFrame:
    return ingest.listing_files(read_input(spark, root, "file_listing"))


def invoice_inventory(spark: SparkSession, root: str) -> DataFrame:
    """The whole invoice job: every listed file with folders, date and status."""
    return jobs.invoice_inventory_job(spark, table_path(root, "file_listing"))


# --- journey views -------------------------------------------------------------


def prevailing_status_view(spark: SparkSession, root: str) -> DataFrame:
    ex = _extract(spark, root, "activity_log")
    return journey_ops.prevailing_status_view(ex.types, ex.statuses)


DEFAULT_REVIEW_WINDOW = (date(2025, 5, 1), date(2025, 7, 31))


def member_history(spark: SparkSession, root: str) -> DataFrame:
    """Journey rows of the current-roster members over the review window."""
    roster = jobs.report_table(spark, table_path(root, "member_roster"), "member_roster")
    return journey_ops.member_history(journey_of(spark, root), roster, *DEFAULT_REVIEW_WINDOW)


# --- time series ---------------------------------------------------------------


def decompose_active_series(spark: SparkSession, root: str) -> DataFrame:
    """STL components of daily active counts per segment and trend window."""
    store = TableStore.for_session(spark)
    series = timeseries.segment_daily_active(journey_of(spark, root))
    path = store.write(timeseries.decompose_active_series(series), "active_series_components")
    return store.read_path(path)


def series_strength(spark: SparkSession, root: str) -> DataFrame:
    """Strength of the trend and of the yearly season of each segment's daily series."""
    series = timeseries.segment_daily_active(journey_of(spark, root))
    return timeseries.series_strength(timeseries.decompose_active_series(series, period=365))


# --- flows ---------------------------------------------------------------------


def _default_ends():
    return flows.month_ends(*flows.default_months(AS_OF))


def state_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Month-end state pairs over the twelve months before the run month."""
    return flows.state_transitions(journey_of(spark, root), _default_ends())


def _matrix(spark: SparkSession, root: str) -> jobs.FlowMatrix:
    return jobs.flow_matrix(spark, table_path(root, "flow_matrix"))


def account_flows(spark: SparkSession, root: str) -> DataFrame:
    m = _matrix(spark, root)
    return flows.account_flows(state_transitions(spark, root), m.cells, m.categories, _default_ends())


def orphan_transitions(spark: SparkSession, root: str) -> DataFrame:
    return flows.orphan_transitions(state_transitions(spark, root), _matrix(spark, root).cells)


def rule_based_balances(spark: SparkSession, root: str) -> DataFrame:
    return flows.rule_based_balances(state_transitions(spark, root), _default_ends())


DEFAULT_BUCKET_DATES = (date(2024, 7, 31), date(2025, 7, 31))


def bucket_comparison(spark: SparkSession, root: str) -> DataFrame:
    return flows.bucket_comparison(journey_of(spark, root), *DEFAULT_BUCKET_DATES)


def monthly_account_flows(spark: SparkSession, root: str) -> DataFrame:
    """The whole monthly flow job for the twelve months before the run month."""
    first, last = flows.default_months(AS_OF)
    return jobs.monthly_account_flows_job(spark, journey_of(spark, root), table_path(root, "flow_matrix"), first, last).totals


def member_transitions(spark: SparkSession, root: str) -> DataFrame:
    return flows.member_transitions(journey_of(spark, root), types_of(spark, root), _default_ends())


def flow_tie_out(spark: SparkSession, root: str) -> DataFrame:
    return flows.flow_tie_out(account_flows(spark, root))


def trial_conversion_flow(spark: SparkSession, root: str) -> DataFrame:
    """Account flows of every month since 2020, with trial conversions counted from members."""
    tables, m = refreshed(spark, root), _matrix(spark, root)
    ends = flows.month_ends(CALENDAR_START.strftime("%Y-%m"), flows.default_months(AS_OF)[1])
    totals = flows.account_flows(flows.state_transitions(tables.journey, ends), m.cells, m.categories, ends)
    return flows.trial_conversion_flow(totals, flows.member_transitions(tables.journey, tables.types, ends)).select("month_end", *m.categories)


# --- churn and retention -------------------------------------------------------

DEFAULT_CHURN_DATE = date(2025, 7, 31)


def churn_at_date(spark: SparkSession, root: str) -> DataFrame:
    return retention.churn_at_date(journey_of(spark, root), DEFAULT_CHURN_DATE, 30)


def good_standing(spark: SparkSession, root: str) -> DataFrame:
    return retention.good_standing(journey_of(spark, root), AS_OF, 6)


def post_leave_paths(spark: SparkSession, root: str) -> DataFrame:
    return retention.post_leave_paths(journey_of(spark, root))


def winback_after_leave(spark: SparkSession, root: str) -> DataFrame:
    return retention.winback_after_leave(journey_of(spark, root))


def leaves_to_date(spark: SparkSession, root: str) -> DataFrame:
    return retention.leaves_to_date(journey_of(spark, root))


def daily_winbacks(spark: SparkSession, root: str) -> DataFrame:
    return retention.daily_winbacks(journey_of(spark, root))


def first_tenure_survival(spark: SparkSession, root: str) -> DataFrame:
    return retention.first_tenure_survival(journey_of(spark, root))


def time_to_winback(spark: SparkSession, root: str) -> DataFrame:
    return retention.time_to_winback(journey_of(spark, root))


def membership_spells(spark: SparkSession, root: str) -> DataFrame:
    """Every unbroken stretch of active membership, how long it lasted and what ended it."""
    return spells.membership_spells(journey_of(spark, root), AS_OF)


def leave_path_counts(spark: SparkSession, root: str) -> DataFrame:
    """The ways members take after going on leave, and how often each is taken."""
    return spells.leave_path_counts(journey_of(spark, root))


# --- trials --------------------------------------------------------------------


def monthly_trial_starts(spark: SparkSession, root: str) -> DataFrame:
    return trials.monthly_trial_starts(types_of(spark, root))


def trial_conversions(spark: SparkSession, root: str) -> DataFrame:
    return trials.trial_conversions(types_of(spark, root))


def conversion_rate_by_month(spark: SparkSession, root: str) -> DataFrame:
    return trials.conversion_rate_by_month(types_of(spark, root))


def trial_after_membership(spark: SparkSession, root: str) -> DataFrame:
    return trials.trial_after_membership(types_of(spark, root))


def repeat_trials_by_year(spark: SparkSession, root: str) -> DataFrame:
    return trials.repeat_trials_by_year(types_of(spark, root))


def trial_rollover_series(spark: SparkSession, root: str) -> DataFrame:
    return trials.trial_rollover_series(types_of(spark, root))


def superseded_trials(spark: SparkSession, root: str) -> DataFrame:
    return trials.superseded_trials(types_of(spark, root), "month")


def trial_meta(spark: SparkSession, root: str) -> DataFrame:
    return trials.trial_meta(types_of(spark, root))


def enrollment_trial_origin(spark: SparkSession, root: str) -> DataFrame:
    return trials.enrollment_trial_origin(journey_of(spark, root), types_of(spark, root))


def signup_trial_share(spark: SparkSession, root: str) -> DataFrame:
    return trials.signup_trial_share(enrollment_trial_origin(spark, root))


def trial_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return trials.trial_outcomes(types_of(spark, root), journey_of(spark, root))


def trial_journey_paths(spark: SparkSession, root: str) -> DataFrame:
    return trials.trial_journey_paths(types_of(spark, root))


def cohort_history(spark: SparkSession, root: str) -> DataFrame:
    return trials.cohort_history(types_of(spark, root), "ever_trial")


def member_tier_sets(spark: SparkSession, root: str) -> DataFrame:
    return trials.member_tier_sets(read_input(spark, root, "membership_records"))


def conversion_by_trial_path(spark: SparkSession, root: str) -> DataFrame:
    return trials.conversion_by_trial_path(types_of(spark, root))


def trial_gaps(spark: SparkSession, root: str) -> DataFrame:
    return trials.trial_gaps(types_of(spark, root))


# --- shopping ------------------------------------------------------------------


def trial_conversion_scores(spark: SparkSession, root: str) -> DataFrame:
    """The chance of each running trial to convert, so that outreach goes where it helps."""
    store = TableStore.for_session(spark)
    shop = jobs.shop_table(spark, table_path(root, "shop_visits"))
    judged = store.read_path(store.write(trial_scores.early_trials(types_of(spark, root), shop), "early_trials"))
    return trial_scores.score_running_trials(judged, trial_scores.fit_conversion(judged))


def _outreach(spark: SparkSession, root: str) -> jobs.Outreach:
    return jobs.trial_outreach_job(
        spark, types_of(spark, root), table_path(root, "shop_visits"), table_path(root, "contact_directory")
    )


def trial_shopping_habits(spark: SparkSession, root: str) -> DataFrame:
    return _outreach(spark, root).habits.select(*shopping.HABIT_COLUMNS)


def weekly_trial_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return shopping.weekly_trial_cohorts(_outreach(spark, root).habits)


def trial_outreach_targets(spark: SparkSession, root: str) -> DataFrame:
    """The whole outreach job: habits, targets and the dated export."""
    return _outreach(spark, root).targets


def shopping_weekday_profile(spark: SparkSession, root: str) -> DataFrame:
    shop = jobs.shop_table(spark, table_path(root, "shop_visits"))
    return shopping.shopping_weekday_profile(_outreach(spark, root).habits, shop)


def lapsed_shoppers(spark: SparkSession, root: str) -> DataFrame:
    """The winback call list: lapsed members who still shop, also exported as a dated CSV."""
    found, _ = jobs.lapsed_shoppers_job(
        spark, refreshed(spark, root), table_path(root, "shop_visits"), table_path(root, "contact_directory")
    )
    return found


def shoppers_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct shoppers over the week, month, quarter and year before every day."""
    return shopping.shoppers_by_period(jobs.shopper_summary_table(spark, table_path(root, "shop_visits")), VISITS_START, AS_OF.date())


def approx_monthly_shoppers(spark: SparkSession, root: str) -> DataFrame:
    return shopping.approx_monthly_shoppers(jobs.shop_table(spark, table_path(root, "shop_visits")))


# --- data quality --------------------------------------------------------------


def profile_table(spark: SparkSession, root: str) -> DataFrame:
    return quality.profile_table(_extract(spark, root, "activity_log").clean)


def value_distribution(spark: SparkSession, root: str) -> DataFrame:
    return quality.value_distribution(_extract(spark, root, "activity_log").clean, "activity_type", 15)


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    types = types_of(spark, root)
    contacts = read_input(spark, root, "contact_directory")
    matrix = ingest.flow_matrix_cells(read_input(spark, root, "flow_matrix")).select("curr_state", "prev_state", "category")
    sheet_rows = matrix.filter(F.col("category") == F.lit(jobs.flow_matrix(spark, table_path(root, "flow_matrix")).categories[0]))
    return (
        quality.duplicate_keys("types", types, [F.col(c) for c in history.HISTORY_KEY])
        .unionByName(quality.duplicate_keys("contacts", contacts, [member_key("email")]))
        .unionByName(quality.duplicate_keys("flow_matrix", sheet_rows, [F.col("curr_state"), F.col("prev_state")]))
    )


def simultaneous_entries(spark: SparkSession, root: str) -> DataFrame:
    return quality.simultaneous_entries(_extract(spark, root, "activity_log").statuses, "day")


def trace_to_source(spark: SparkSession, root: str) -> DataFrame:
    ex = _extract(spark, root, "activity_log")
    clashes = quality.simultaneous_entries(ex.statuses, "day").join(
        ex.statuses.select("source_seq", "type_raw"), "source_seq"
    )
    raw = ingest.with_activity_checks(read_input(spark, root, "activity_log"))
    return quality.trace_to_source(clashes, raw)


def compare_extracts(spark: SparkSession, root: str) -> DataFrame:
    return quality.compare_extracts(_extract(spark, root, "activity_log").clean, _extract(spark, root, "activity_update").clean)


def new_plan_members_by_month(spark: SparkSession, root: str) -> DataFrame:
    """New sign-ups per month and plan in the two extracts side by side."""
    return quality.new_plan_members_by_month(_extract(spark, root, "activity_log").types, _extract(spark, root, "activity_update").types)


def interval_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return quality.interval_anomalies(journey_of(spark, root))


def unclassified_events(spark: SparkSession, root: str) -> DataFrame:
    clean = _extract(spark, root, "activity_log").clean
    return cleaning.unclassified_events(cleaning.select_best_transaction(cleaning.dedupe_activity(clean)))


def journey_coverage(spark: SparkSession, root: str) -> DataFrame:
    return quality.journey_coverage(types_of(spark, root), journey_of(spark, root))


def conflicting_enrollments(spark: SparkSession, root: str) -> DataFrame:
    return quality.conflicting_enrollments(journey_of(spark, root))


DEFAULT_CHECK_DATE = date(2025, 7, 31)


def inactive_member_history(spark: SparkSession, root: str) -> DataFrame:
    return quality.inactive_member_history(journey_of(spark, root), DEFAULT_CHECK_DATE)


def reconcile_roster(spark: SparkSession, root: str) -> DataFrame:
    roster = read_input(spark, root, "member_roster")
    return quality.reconcile_roster(journey_of(spark, root), roster, DEFAULT_CHECK_DATE)


def reconcile_reports(spark: SparkSession, root: str) -> DataFrame:
    memberships = jobs.report_table(spark, table_path(root, "membership_records"), "membership_records")
    signups = _extract(spark, root, "activity_log").clean.filter(F.col("activity_type") == "Membership Signup")
    return quality.reconcile_reports(memberships, signups, by_day=False)


def type_status_crosstab(spark: SparkSession, root: str) -> DataFrame:
    memberships = jobs.report_table(spark, table_path(root, "membership_records"), "membership_records")
    return quality.type_status_crosstab(memberships, 10)


# --- payments ------------------------------------------------------------------


def payment_failure_summary(spark: SparkSession, root: str) -> DataFrame:
    return payments.payment_failure_summary(jobs.report_table(spark, table_path(root, "payment_failures"), "payment_failures"))


def payment_followup(spark: SparkSession, root: str) -> DataFrame:
    """The whole payment job: the follow-up list, also exported as a dated CSV."""
    _, followup, _ = jobs.payment_followup_job(spark, table_path(root, "payment_failures"), table_path(root, "activations"))
    return followup


# --- streaming -----------------------------------------------------------------


def streaming_activity_merge(spark: SparkSession, root: str) -> DataFrame:
    """Both extracts streamed as manifests, history first, merged batch by batch."""
    store = TableStore.for_session(spark)
    log, update = table_path(root, "activity_log"), table_path(root, "activity_update")
    key = input_fingerprint(spark, [log, update], {})
    manifests = f"{store.root}/stream_manifests_{key}"
    announce_extracts(spark, manifests, [(0, log, "activity_log", HISTORY_AS_OF), (1, update, "activity_update", AS_OF)])
    return merge_stream(spark, manifests, store, f"stream_history_{key}").select(*TYPE_COLUMNS)


def streaming_store_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Daily visits and distinct shoppers from the visit log read as a stream."""
    store = TableStore.for_session(spark)
    key = input_fingerprint(spark, [table_path(root, "shop_visits")], {})
    return run_store_traffic(spark, root, "shop_visits.parquet", store, f"store_traffic_{key}")


def visit_standing(spark: SparkSession, root: str) -> DataFrame:
    """Each store visit with the shopper's stage of membership at that moment, from the visit log read as a stream."""
    store = TableStore.for_session(spark)
    tables = refreshed(spark, root)
    timeline = jobs.stage_timeline_table(spark, tables.journey, tables.types, tables.path)
    key = input_fingerprint(spark, [table_path(root, "shop_visits")], {"history": tables.path})
    return run_visit_standing(spark, root, "shop_visits.parquet", timeline, store, f"visit_standing_{key}")
