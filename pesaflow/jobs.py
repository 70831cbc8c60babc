"""Runnable jobs: each takes a session and the folder of source tables.

Every job reads the Parquet tables in ``tables_dir`` (``<name>.parquet``) and
returns a DataFrame. Default arguments are a two-week period of the sample data
(2024-01-22 to 2024-02-04) and the example choices used in the README; pass
your own to run other periods. Jobs that write (ingestion, exports, staff
batches, streams) write below the session's ``spark.checkpoint.dir`` and return
what they published.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import periods
from . import providers as reg
from .functions.keys import compact_date_key, midnight_key
from .operators import activity, filters, quality, round_trips as returned, subscribers, totals, tracing, volumes
from .operators import reports as report_ops
from .operators import staff as staff_ops
from .operators.ordering import order_by_provider as _order_by_provider
from .plans import catalogue as catalogue_plan
from .plans import daily_summary, incremental, ingest, nightly, staff_history as history, staff_store
from .plans import dashboard as dash
from .plans import reports as report_plan
from .plans import search as search_plan
from .schemas import STAFF_COLUMNS
from .session import new_run_dir, shared_root
from .sinks import csv as csv_sink
from .sources import tables as src
from .streaming import ingest as stream_ingest
from .streaming import live_dashboard as live

START = "2024-01-22"
END = "2024-02-04"
AS_OF = "2024-02-04"
# The whole quarter of the sample data, and its days with four full weeks before them.
FIRST_DAY = "2024-01-01"
FIRST_USUAL_DAY = "2024-01-29"
LAST_DAY = "2024-03-31"

Day = str | dt.date


def _tables(tables_dir: str) -> src.TableFolder:
    return src.TableFolder(tables_dir)


def daily_rows(
    spark: SparkSession,
    tables_dir: str,
    start: Day | None = None,
    end: Day | None = None,
    providers: str | Iterable[str] | None = None,
) -> DataFrame:
    """Canonical daily rows (valid days only) straight from the source table.

    A period and a provider choice are also pushed to the Parquet scan.
    """
    return ingest.daily_rows_for_period(spark, _tables(tables_dir).path("daily_reports"), start, end, providers)


# ---------------------------------------------------------------- dashboard


def dashboard(spark: SparkSession, tables_dir: str, start: Day = START, end: Day = END) -> DataFrame:
    """Market dashboard over a period: per-provider measures, market totals, shares and labels."""
    return dash.dashboard(daily_rows(spark, tables_dir, start, end), start, end)


def dashboard_default(spark: SparkSession, tables_dir: str, as_of: Day | None = AS_OF) -> DataFrame:
    """The dashboard for the day before ``as_of`` through ``as_of``."""
    start, end = periods.trailing(as_of, 1)
    return dash.dashboard_default(daily_rows(spark, tables_dir, start, end), as_of)


def dashboard_by_day(spark: SparkSession, tables_dir: str, start: Day = START, end: Day = END) -> DataFrame:
    """Measures and transaction share per provider and day of the period."""
    return dash.dashboard_by_day(daily_rows(spark, tables_dir, start, end), start, end)


def market_totals(spark: SparkSession, tables_dir: str, start: Day = START, end: Day = END) -> DataFrame:
    """Whole-market measures over the period, as one row."""
    return totals.market_totals(filters.filter_day_range(daily_rows(spark, tables_dir, start, end), start, end))


def _provider_measures(spark, tables_dir, start, end, columns) -> DataFrame:
    rows = filters.filter_day_range(daily_rows(spark, tables_dir, start, end), start, end)
    return totals.provider_totals(rows).select("provider", *columns)


def total_transactions(spark: SparkSession, tables_dir: str, start: Day = START, end: Day = END) -> DataFrame:
    """Per-provider transaction count (sum of tr_count), zero for providers without rows."""
    return _provider_measures(spark, tables_dir, start, end, ["transactions"])


def total_amount_fee(spark: SparkSession, tables_dir: str, start: Day = START, end: Day = END) -> DataFrame:
    """Per-provider amount and fee, zero for providers without rows."""
    return _provider_measures(spark, tables_dir, start, end, ["amount", "fee"])


def total_cash_in(spark: SparkSession, tables_dir: str, start: Day = START, end: Day = END) -> DataFrame:
    """Per-provider cash-in (type IN), zero for providers without rows."""
    return _provider_measures(spark, tables_dir, start, end, ["cash_in"])


def total_cash_out(spark: SparkSession, tables_dir: str, start: Day = START, end: Day = END) -> DataFrame:
    """Per-provider cash-out (type OUT), zero for providers without rows."""
    return _provider_measures(spark, tables_dir, start, end, ["cash_out"])


def fill_missing_providers(spark: SparkSession, tables_dir: str, operation_type: str = "B2B") -> DataFrame:
    """Per-provider totals of one type over all days, with zero rows for providers that lack it."""
    rows = filters.filter_operation_type(daily_rows(spark, tables_dir), operation_type)
    measured = rows.select(
        "provider",
        F.col("tr_count").alias("transactions"),
        F.col("sum_amount").alias("amount"),
        F.col("sum_fee").alias("fee"),
    )
    return totals.fill_missing_providers(measured, ("transactions", "amount", "fee"))


def _share(spark, tables_dir, start, end, measure) -> DataFrame:
    return dash.share_table(daily_rows(spark, tables_dir, start, end), start, end, measure)


def transaction_share(spark: SparkSession, tables_dir: str, start: Day = START, end: Day = END) -> DataFrame:
    """Each provider's share of market transactions, in percent."""
    return _share(spark, tables_dir, start, end, "transactions")


def amount_share(spark: SparkSession, tables_dir: str, start: Day = START, end: Day = END) -> DataFrame:
    """Each provider's share of the market amount, in percent."""
    return _share(spark, tables_dir, start, end, "amount")


def fee_share(spark: SparkSession, tables_dir: str, start: Day = START, end: Day = END) -> DataFrame:
    """Each provider's share of the market fee, in percent."""
    return _share(spark, tables_dir, start, end, "fee")


def label_magnitudes(spark: SparkSession, tables_dir: str, start: Day = START, end: Day = END) -> DataFrame:
    """Short K/M/B/T labels of the dashboard's five measures."""
    return dash.magnitude_labels(dashboard(spark, tables_dir, start, end))


def label_percentages(spark: SparkSession, tables_dir: str, start: Day = START, end: Day = END) -> DataFrame:
    """One-decimal percentage labels of the providers' transaction shares."""
    return dash.percentage_labels(transaction_share(spark, tables_dir, start, end))


# ---------------------------------------------------------------- daily filters


def filter_day_range(spark: SparkSession, tables_dir: str, start: Day = START, end: Day = END) -> DataFrame:
    """Daily rows whose day lies in the period, both ends included."""
    return filters.filter_day_range(daily_rows(spark, tables_dir, start, end), start, end)


def trailing_period(spark: SparkSession, tables_dir: str, as_of: Day = AS_OF, days: int = 7) -> DataFrame:
    """Daily rows from ``days`` days before ``as_of`` through ``as_of``."""
    start, end = periods.trailing(as_of, days)
    return filters.trailing_period(daily_rows(spark, tables_dir, start, end), as_of, days)


def filter_provider(
    spark: SparkSession, tables_dir: str, providers: str | Iterable[str] = ("Viettel", "TTCL")
) -> DataFrame:
    """Daily rows of the chosen providers, all days."""
    chosen = reg.resolve(providers)
    return filters.filter_provider(daily_rows(spark, tables_dir, providers=chosen), chosen)


def filter_operation_type(spark: SparkSession, tables_dir: str, operation_type: str | None = "P2P NR") -> DataFrame:
    """Daily rows of one exact operation type, all days."""
    return filters.filter_operation_type(daily_rows(spark, tables_dir), operation_type)


# ---------------------------------------------------------------- sources


def tag_provider(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw daily summary rows with their provider label added."""
    return src.tag_provider(src.read_daily_reports(spark, _tables(tables_dir).path("daily_reports")))


def scan_daily_reports(spark: SparkSession, tables_dir: str, provider: str = "Viettel") -> DataFrame:
    """One provider's daily rows with typed day, invalid days kept as NULL."""
    return src.scan_daily_reports(spark, _tables(tables_dir).path("daily_reports"), provider)


def scan_transactions(spark: SparkSession, tables_dir: str, provider: str = "Tigo") -> DataFrame:
    """One provider's feed in its own layout, schema-checked."""
    path = _tables(tables_dir).path(reg.by_label(provider).feed_table)
    return src.scan_transactions(spark, path, provider)


def normalize_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All six feeds on the canonical column names, without provider."""
    return union_transactions(spark, tables_dir).drop("provider")


def union_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All six feeds, provider-tagged, with repeats and shared ids."""
    return src.union_transactions(spark, _tables(tables_dir))


def operation_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which product belongs to which operation type (the Airtel catalogue)."""
    lookup = src.read_operation_lookup(spark, _tables(tables_dir).path("airtel_lookup"))
    return catalogue_plan.operation_catalogue(lookup, "Airtel")


# ---------------------------------------------------------------- ingestion


def ingest_daily_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the canonical daily table and quarantine; return the canonical table."""
    daily_path, _, _ = ingest.run_ingest_daily(spark, _tables(tables_dir))
    return ingest.read_daily_table(spark, daily_path)


def ingest_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the canonical transaction table and quarantine; return the canonical table."""
    txn_path, _, _ = ingest.run_ingest_transactions(spark, _tables(tables_dir))
    return ingest.read_transactions_table(spark, txn_path)


def load_all_sources(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Ingest and publish both canonical tables; return per-source row counts."""
    result = ingest.load_all_sources(spark, _tables(tables_dir), folder or new_run_dir(spark, "load_all_sources"))
    return result.counts


def daily_summary_from_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily summaries rebuilt from the feeds, with the types and fees that were booked."""
    txns = ingest.ingest_transactions(spark, _tables(tables_dir)).rows
    charges = src.read_charges(spark, _tables(tables_dir).path("charges"))
    return daily_summary.daily_summary_from_transactions(txns, charges, operation_catalogue(spark, tables_dir))


def reconcile_daily_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the providers' daily summaries and their own transactions disagree."""
    return daily_summary.reconcile(daily_rows(spark, tables_dir), daily_summary_from_transactions(spark, tables_dir))


def trace_money(spark: SparkSession, tables_dir: str, number: str = "255740000100", start: Day = START, end: Day = END) -> DataFrame:
    """Every phone number that money from one number could have reached in the period, when, and by which way."""
    txns = filters.transactions_in_period(ingest.ingest_transactions(spark, _tables(tables_dir)).rows, start, end)
    return tracing.trace_money(txns, number, new_run_dir(spark, "trace_money"))


def subscriber_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile per phone number over all feeds."""
    return subscribers.subscriber_profiles(ingest.ingest_transactions(spark, _tables(tables_dir)).rows)


def round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money that may have come back to its sender through other phone numbers within 24 hours."""
    return returned.round_trips(ingest.ingest_transactions(spark, _tables(tables_dir)).rows, new_run_dir(spark, "round_trips"))


def busiest_24_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most that each phone number sent within any 24 hours, and when."""
    return activity.busiest_24_hours(ingest.ingest_transactions(spark, _tables(tables_dir)).rows)


def active_numbers(spark: SparkSession, tables_dir: str, start: Day = FIRST_DAY, end: Day = LAST_DAY) -> DataFrame:
    """Different phone numbers that used each provider on each day, and within 30 and 90 days up to it."""
    return activity.active_numbers(ingest.ingest_transactions(spark, _tables(tables_dir)).rows, start, end)


def unusual_volumes(spark: SparkSession, tables_dir: str, start: Day = FIRST_USUAL_DAY, end: Day = LAST_DAY) -> DataFrame:
    """How far each product's transactions are from what is usual for it, day by day."""
    return volumes.unusual_volumes(daily_rows(spark, tables_dir), start, end)


# ---------------------------------------------------------------- reports


def _logged(spark: SparkSession, result: report_plan.Reports) -> DataFrame:
    """Compute the reports once, for the log and the caller alike."""
    shared_root(spark)
    computed = report_plan.Reports(result.rows.checkpoint())
    computed.log_record_counts()
    return computed.rows


def reports(
    spark: SparkSession,
    tables_dir: str,
    providers: str | Iterable[str] | None = "All",
    operation_type: str | None = None,
    start: Day = START,
    end: Day = END,
) -> DataFrame:
    """Both labelled reports for a provider choice, type choice and period; logs each report's record count."""
    rows = daily_rows(spark, tables_dir, start, end, providers)
    return _logged(spark, report_plan.reports(rows, providers, operation_type, start, end))


def reports_default(spark: SparkSession, tables_dir: str, as_of: Day | None = AS_OF) -> DataFrame:
    """Both reports, all types and providers, for the week ending on ``as_of``; logs record counts."""
    start, end = periods.trailing(as_of, 7)
    return _logged(spark, report_plan.reports_default(daily_rows(spark, tables_dir, start, end), as_of))


def reports_for_provider_list(
    spark: SparkSession,
    tables_dir: str,
    providers: Iterable[str] = ("Viettel", "Tigo", "Vodacom", "Zantel", "Airtel"),
    operation_type: str = "P2P",
    start: Day = START,
    end: Day = END,
) -> DataFrame:
    """Both reports for a list of providers and one type."""
    return reports(spark, tables_dir, list(providers), operation_type, start, end)


def _period_rows(spark, tables_dir, providers, start, end) -> DataFrame:
    rows = filters.filter_provider(daily_rows(spark, tables_dir, start, end, providers), providers)
    return filters.filter_day_range(rows, start, end)


def report_by_operation(
    spark: SparkSession, tables_dir: str, provider: str = "Vodacom", start: Day = START, end: Day = END
) -> DataFrame:
    """One provider's per-product report."""
    return report_ops.report_by_operation(_period_rows(spark, tables_dir, provider, start, end))


def report_by_operation_for_type(
    spark: SparkSession,
    tables_dir: str,
    provider: str = "Vodacom",
    operation_type: str = "P2P",
    start: Day = START,
    end: Day = END,
) -> DataFrame:
    """One provider's per-product report for one type."""
    return report_ops.report_by_operation(_period_rows(spark, tables_dir, provider, start, end), operation_type)


def report_by_type(
    spark: SparkSession, tables_dir: str, provider: str = "Airtel", start: Day = START, end: Day = END
) -> DataFrame:
    """One provider's per-type report."""
    return report_ops.report_by_type(_period_rows(spark, tables_dir, provider, start, end))


def report_by_type_for_type(
    spark: SparkSession,
    tables_dir: str,
    provider: str = "Airtel",
    operation_type: str = "IN",
    start: Day = START,
    end: Day = END,
) -> DataFrame:
    """One provider's totals for one type: zero or one row."""
    return report_ops.report_by_type(_period_rows(spark, tables_dir, provider, start, end), operation_type)


def union_operation_reports(
    spark: SparkSession, tables_dir: str, operation_type: str | None = None, start: Day = START, end: Day = END
) -> DataFrame:
    """Per-product report of all providers, not merged across providers."""
    return report_ops.report_by_operation(_period_rows(spark, tables_dir, None, start, end), operation_type)


def union_type_reports(
    spark: SparkSession, tables_dir: str, operation_type: str | None = "OUT", start: Day = START, end: Day = END
) -> DataFrame:
    """Per-type report of all providers for one type, not merged across providers."""
    return report_ops.report_by_type(_period_rows(spark, tables_dir, None, start, end), operation_type)


def order_by_provider(spark: SparkSession, tables_dir: str, start: Day = START, end: Day = END) -> DataFrame:
    """The all-provider type report ranked by the report provider sequence."""
    by_type = report_ops.report_by_type(_period_rows(spark, tables_dir, None, start, end))
    return _order_by_provider(by_type, reg.REPORT_ORDER, F.col("type").asc_nulls_first())


# ---------------------------------------------------------------- search


def search_transactions(
    spark: SparkSession,
    tables_dir: str,
    providers: str | Iterable[str] | None = "All",
    term: str | None = "",
    start: Day = START,
    end: Day = END,
    whole_end_day: bool = False,
) -> DataFrame:
    """Numbered and labelled transaction search."""
    rows = search_plan.search_transactions(spark, _tables(tables_dir), providers, term, start, end, whole_end_day)
    return search_plan.display_search(rows)


def search_transactions_whole_end_day(
    spark: SparkSession, tables_dir: str, start: Day = START, end: Day = END
) -> DataFrame:
    """Transaction search over all providers including the whole end day."""
    return search_plan.search_transactions(spark, _tables(tables_dir), "All", "", start, end, whole_end_day=True)


def search_by_msisdn_all_providers(
    spark: SparkSession, tables_dir: str, term: str = "08780393", start: Day = START, end: Day = END
) -> DataFrame:
    """All providers' transactions where sender or recipient contains the phone term."""
    return search_plan.search_transactions(spark, _tables(tables_dir), "All", term, start, end)


def transactions_in_period(
    spark: SparkSession, tables_dir: str, provider: str = "Tigo", start: Day = START, end: Day = END
) -> DataFrame:
    """One provider's transactions from the start day's midnight to the end day's midnight."""
    return search_plan.search_transactions(spark, _tables(tables_dir), provider, None, start, end)


def transactions_by_msisdn(
    spark: SparkSession,
    tables_dir: str,
    provider: str = "Vodacom",
    term: str = "0740000100",
    start: Day = START,
    end: Day = END,
) -> DataFrame:
    """One provider's transactions in the period matching a phone term."""
    return search_plan.search_transactions(spark, _tables(tables_dir), provider, term, start, end)


def number_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transaction with its gap-free display serial number."""
    return search_plan.number_for_display(union_transactions(spark, tables_dir))


def record_counts(spark: SparkSession, tables_dir: str, start: Day = START, end: Day = END) -> DataFrame:
    """Result rows of the search, both reports and the catalogue."""
    found = search_plan.search_transactions(spark, _tables(tables_dir), "All", "", start, end)
    report_rows = report_plan.reports(daily_rows(spark, tables_dir, start, end), "All", None, start, end).rows
    catalogue = operation_catalogue(spark, tables_dir)

    def counted(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("records")).select(F.lit(name).alias("result"), "records")

    return (
        counted(found, "search")
        .unionByName(counted(report_rows.where(F.col("report") == "operation"), "operation_report"))
        .unionByName(counted(report_rows.where(F.col("report") == "type"), "type_report"))
        .unionByName(counted(catalogue, "catalogue"))
    )


# ---------------------------------------------------------------- quality and keys


def transactions_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-provider load check of the feeds."""
    return quality.transactions_quality(union_transactions(spark, tables_dir))


def daily_reports_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-provider load check of the daily summaries."""
    return quality.daily_reports_quality(src.read_daily_reports(spark, _tables(tables_dir).path("daily_reports")))


def compact_date_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct ``tdate`` text with its compact integer key."""
    raw = src.read_daily_reports(spark, _tables(tables_dir).path("daily_reports"))
    return raw.select("tdate").distinct().withColumn("key", compact_date_key("tdate"))


def midnight_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staff request with the midnight key of its submission day."""
    requests = src.read_staff_requests(spark, _tables(tables_dir).path("staff_requests"))
    return requests.select("request_id", midnight_key("submitted_at").alias("midnight_key"))


# ---------------------------------------------------------------- exports


def _export(spark: SparkSession, rows: DataFrame, writer, header, name: str, single_file: bool = False) -> DataFrame:
    path = f"{new_run_dir(spark, name)}/{name}.csv"
    writer(rows, path, single_file=single_file)
    return csv_sink.read_export(spark, path, header)


def export_operation_report(spark: SparkSession, tables_dir: str, start: Day = START, end: Day = END) -> DataFrame:
    """Write the all-provider product report as CSV; return the file read back as text."""
    rows = union_operation_reports(spark, tables_dir, None, start, end)
    return _export(spark, rows, csv_sink.export_operation_report, csv_sink.OPERATION_REPORT_HEADER, "operation_report")


def export_type_report(spark: SparkSession, tables_dir: str, start: Day = START, end: Day = END) -> DataFrame:
    """Write the all-provider type report as CSV; return the file read back as text."""
    rows = union_type_reports(spark, tables_dir, "OUT", start, end)
    return _export(spark, rows, csv_sink.export_type_report, csv_sink.TYPE_REPORT_HEADER, "type_report")


def export_transactions(spark: SparkSession, tables_dir: str, start: Day = START, end: Day = END) -> DataFrame:
    """Write an all-provider search result as CSV; return the file read back as text."""
    rows = search_plan.search_transactions(spark, _tables(tables_dir), "All", "", start, end)
    return _export(spark, rows, csv_sink.export_transactions, csv_sink.TRANSACTIONS_HEADER, "transactions")


def export_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the operation catalogue as CSV; return the file read back as text."""
    rows = operation_catalogue(spark, tables_dir)
    return _export(spark, rows, csv_sink.export_catalogue, csv_sink.CATALOGUE_HEADER, "catalogue")


# ---------------------------------------------------------------- staff


def _staffs(spark, tables_dir) -> DataFrame:
    return src.read_staffs(spark, _tables(tables_dir).path("staffs"))


def _logins(spark, tables_dir) -> DataFrame:
    return src.read_staff_logins(spark, _tables(tables_dir).path("staff_logins"))


def staff_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All staff with full name, display phone and unblocked flag."""
    return staff_ops.staff_directory(_staffs(spark, tables_dir))


def staff_search(spark: SparkSession, tables_dir: str, column: str = "level", keyword: str = "NOC Agent") -> DataFrame:
    """Staff whose chosen column equals the keyword."""
    return staff_ops.staff_search(_staffs(spark, tables_dir), column, keyword)


def staff_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full staff records of the usernames that have a login."""
    return staff_ops.staff_lookup(_staffs(spark, tables_dir), _logins(spark, tables_dir))


def account_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bulk access audit of every known username."""
    return staff_ops.account_status(_staffs(spark, tables_dir), _logins(spark, tables_dir))


def number_staff_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff list numbered in username order."""
    return staff_ops.number_staff_rows(_staffs(spark, tables_dir))


# ---------------------------------------------------------------- continuous and incremental loads


def stream_ingest_transactions(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Stream the feed files into the canonical table until caught up; return the table."""
    targets = stream_ingest.StreamTargets(folder or new_run_dir(spark, "stream_ingest_transactions"))
    sources = stream_ingest.feed_sources(tables_dir)
    stream_ingest.run_until_caught_up(stream_ingest.start_transaction_ingest(spark, sources, targets, available_now=True))
    return stream_ingest.read_streamed_transactions(spark, targets)


def stream_ingest_daily_reports(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Stream the daily summary files into the canonical daily table until caught up; return it."""
    targets = stream_ingest.StreamTargets(folder or new_run_dir(spark, "stream_ingest_daily_reports"))
    source = f"{tables_dir.rstrip('/')}/daily_reports*.parquet"
    stream_ingest.run_until_caught_up(stream_ingest.start_daily_ingest(spark, source, targets, available_now=True))
    return stream_ingest.read_streamed_daily(spark, targets)


def live_dashboard(
    spark: SparkSession, tables_dir: str, start: Day = START, end: Day = END, folder: str | None = None
) -> DataFrame:
    """Run the live dashboard over the daily summary files until caught up; return the latest snapshot."""
    out = folder or new_run_dir(spark, "live_dashboard")
    source = f"{tables_dir.rstrip('/')}/daily_reports*.parquet"
    stream_ingest.run_until_caught_up([live.start_live_dashboard(spark, source, out, start, end, available_now=True)])
    return live.read_live_dashboard(spark, out)


def incremental_ingest_transactions(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Load feed files not loaded before into the canonical table; return the table."""
    warehouse = folder or new_run_dir(spark, "incremental_ingest_transactions")
    sources = stream_ingest.feed_sources(tables_dir)
    incremental.load_new_files(spark, sources, warehouse)
    return incremental.read_incremental_table(spark, warehouse)


# ---------------------------------------------------------------- staff batches


def _run_staff_batch(spark: SparkSession, tables_dir: str, actions, name: str, folder: str | None) -> staff_store.StaffVersion:
    tables = _tables(tables_dir)
    store = folder or new_run_dir(spark, name)
    requests = src.read_staff_requests(spark, tables.path("staff_requests"))
    version = staff_store.run_staff_batch(
        spark,
        store,
        _staffs(spark, tables_dir),
        _logins(spark, tables_dir),
        requests,
        actions,
        (tables.path("staffs"), tables.path("staff_logins")),
    )
    return version


def _staff_batch(spark: SparkSession, tables_dir: str, actions, name: str, folder: str | None) -> DataFrame:
    version = _run_staff_batch(spark, tables_dir, actions, name, folder)
    return spark.read.parquet(version.staffs).select(*STAFF_COLUMNS)


def apply_staff_requests(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Apply every pending registration and edit; return the published staff table."""
    return _staff_batch(spark, tables_dir, None, "apply_staff_requests", folder)


def staff_append(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Apply the pending registrations only; return the published staff table."""
    return _staff_batch(spark, tables_dir, ("register",), "staff_append", folder)


def staff_update(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Apply the pending edits only; return the published staff table."""
    return _staff_batch(spark, tables_dir, ("edit",), "staff_update", folder)


def staff_request_outcomes(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Apply every pending staff request; return each request's outcome and reason."""
    version = _run_staff_batch(spark, tables_dir, None, "staff_request_outcomes", folder)
    return spark.read.parquet(version.outcomes).select(
        "request_id", "submitted_at", "action", "old_username", "username", "outcome"
    )


def staff_history(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Take pending staff requests into the audit trail; return every version of every staff row."""
    store = folder or new_run_dir(spark, "staff_history")
    requests = src.read_staff_requests(spark, _tables(tables_dir).path("staff_requests"))
    history.continue_history(spark, store, _staffs(spark, tables_dir), requests)
    return history.read_history(spark, store)


def nightly_update(spark: SparkSession, tables_dir: str, start: Day = START, end: Day = END, folder: str | None = None) -> DataFrame:
    """Take in all new files and republish every table and report together; return each result's number of rows."""
    warehouse = folder or new_run_dir(spark, "nightly_update")
    nightly.run_update(spark, _tables(tables_dir), warehouse, start, end)
    return nightly.record_counts(spark, warehouse)
