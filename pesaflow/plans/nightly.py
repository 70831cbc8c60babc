"""The scheduled run of everything: take in new files, and publish all results together.

The warehouse keeps one folder for each table and in it one for each run. A run adds
the rows of the files that no earlier one has taken, and writes the small results anew
over everything taken so far. One line in the publication log then makes all of it
visible at once. A run that is stopped before leaves nothing that readers see, and the
next run takes its files again. A run that finds no new files changes nothing.

Files may arrive beside the source tables' files or inside their folders:
``<table>*.parquet``. Their layout is checked before anything is written.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from .. import providers as reg
from ..frames import literal_frame
from ..schemas import CHARGES, DAILY, DAILY_REPORTS, STAFF_LOGINS, STAFF_REQUESTS, STAFFS, TRANSACTIONS
from ..sources.tables import TableFolder, normalize_transactions, read_checked, read_staff_logins, read_staffs, scan_transactions
from ..storage import accepted_versions, publish, read_runs, save_run
from .daily_summary import daily_summary_from_transactions, reconcile
from .dashboard import dashboard
from .incremental import list_files
from .ingest import DAILY_COLUMNS, TXN_COLUMNS, TXN_QUARANTINE_COLUMNS, ingest_daily_frame, ingest_transactions_frame
from .reports import reports
from .staff_requests import apply_staff_requests

log = logging.getLogger(__name__)

FILES = StructType([StructField("provider", StringType()), StructField("file", StringType())])
COUNTS = StructType([StructField("result", StringType()), StructField("records", LongType())])
TAKEN = StructType([StructField("request_id", LongType())])
_LOADED = StructField("loaded", BooleanType())
TAKEN_TRANSACTIONS = StructType([*TRANSACTIONS.fields, _LOADED])
TAKEN_DAILY = StructType([*DAILY_REPORTS.fields, StructField("provider", StringType()), DAILY["day"], _LOADED])


class Warehouse:
    """The tables as some runs have left them."""

    def __init__(self, spark: SparkSession, root: str, runs: list[str]):
        self.spark, self.root, self.runs = spark, root, runs

    def added(self, table: str, schema: StructType) -> DataFrame:
        """What all runs have added to a table."""
        return read_runs(self.spark, self.root, table, self.runs, schema)

    def last(self, table: str, schema: StructType) -> DataFrame:
        """A table that each run writes whole."""
        return read_runs(self.spark, self.root, table, self.runs[-1:], schema)

    def transactions(self) -> DataFrame:
        return self.added("transactions", TAKEN_TRANSACTIONS).where("loaded").select(*TXN_COLUMNS)

    def transactions_quarantine(self) -> DataFrame:
        return self.added("transactions", TAKEN_TRANSACTIONS).where("NOT loaded").select(*TXN_QUARANTINE_COLUMNS)

    def daily(self) -> DataFrame:
        return self.added("daily", TAKEN_DAILY).where("loaded").select(*DAILY_COLUMNS)

    def daily_quarantine(self) -> DataFrame:
        return self.added("daily", TAKEN_DAILY).where("NOT loaded").select(*DAILY_REPORTS.names, "provider")


def published(spark: SparkSession, root: str) -> Warehouse:
    """The tables of the last published run, all from the same run."""
    return Warehouse(spark, root, accepted_versions(spark, root))


def _new_files(spark: SparkSession, sources: TableFolder, before: Warehouse) -> dict[str, list[str]]:
    """For each source table, the files that no run has taken; only their names reach the driver."""
    names = [*[p.feed_table for p in reg.PROVIDERS], "daily_reports", "charges", "staff_requests"]
    listings = [files for name in names if (files := list_files(spark, name, f"{sources.root.rstrip('/')}/{name}*.parquet")) is not None]
    found: dict[str, list[str]] = {name: [] for name in names}
    if listings:
        for name, file in reduce(DataFrame.union, listings).join(before.added("files", FILES).select("file"), "file", "left_anti").select("provider", "file").collect():
            found[name].append(file)
    return found


def _take(spark: SparkSession, new: dict[str, list[str]], root: str, run: str) -> None:
    """Write the new rows of feeds, daily summaries and charges."""
    feeds = [
        normalize_transactions(scan_transactions(spark, new[p.feed_table], p.label), p.label).select(F.lit(p.label).alias("provider"), "*") for p in reg.PROVIDERS if new[p.feed_table]
    ]
    if feeds:
        save_run(ingest_transactions_frame(reduce(DataFrame.unionByName, feeds)).typed, root, "transactions", run, "loaded", "provider")
    if new["daily_reports"]:
        save_run(ingest_daily_frame(read_checked(spark, new["daily_reports"], DAILY_REPORTS)).typed, root, "daily", run, "loaded")
    if new["charges"]:
        save_run(read_checked(spark, new["charges"], CHARGES), root, "charges", run)


def _apply_requests(spark: SparkSession, sources: TableFolder, files: list[str], before: Warehouse, run: str) -> None:
    """Write the staff and login tables as the new requests leave them."""
    if before.runs:
        staffs, logins = before.last("staffs", STAFFS), before.last("staff_logins", STAFF_LOGINS)
    else:
        staffs, logins = read_staffs(spark, sources.path("staffs")), read_staff_logins(spark, sources.path("staff_logins"))
    if files:
        requests = read_checked(spark, files, STAFF_REQUESTS)
        save_run(requests.select("request_id").join(before.added("requests", TAKEN), "request_id", "left_anti"), before.root, "requests", run)
        batch = apply_staff_requests(staffs, logins, requests.join(read_runs(spark, before.root, "requests", [run], TAKEN), "request_id", "left_semi"))
        staffs, logins = batch.staffs, batch.logins
    save_run(staffs, before.root, "staffs", run)
    save_run(logins, before.root, "staff_logins", run)


def run_update(spark: SparkSession, sources: TableFolder, root: str, start: str | dt.date, end: str | dt.date) -> str | None:
    """Take in what is new and publish all results; returns the run, or None if nothing was new.

    The dashboard and the reports cover the days from ``start`` to ``end``.
    """
    before = published(spark, root)
    new = _new_files(spark, sources, before)
    if before.runs and not any(new.values()):
        log.info("nothing new")
        return None
    run = uuid.uuid4().hex
    _take(spark, new, root, run)
    _apply_requests(spark, sources, new["staff_requests"], before, run)

    now = Warehouse(spark, root, [*before.runs, run])
    no_types = literal_frame(spark, [("name", "string"), ("type", "string")], [])
    counted = daily_summary_from_transactions(now.transactions(), now.added("charges", CHARGES), no_types)
    save_run(dashboard(now.daily(), start, end), root, "dashboard", run)
    save_run(reports(now.daily(), "All", None, start, end).rows, root, "reports", run)
    save_run(reconcile(now.daily(), counted), root, "reconciliation", run)

    written = {table: spark.read.parquet(f"{root}/{table}/run={run}") for table in ("staffs", "staff_logins", "dashboard", "reports", "reconciliation")}
    results = {
        "transactions": now.transactions(),
        "transactions_quarantine": now.transactions_quarantine(),
        "daily": now.daily(),
        "daily_quarantine": now.daily_quarantine(),
        **written,
    }
    counts = [rows.agg(F.count(F.lit(1)).alias("records")).select(F.lit(name).alias("result"), "records") for name, rows in results.items()]
    save_run(reduce(DataFrame.union, counts).coalesce(1), root, "counts", run)
    files = [(name, file) for name, files in new.items() for file in files]
    save_run(literal_frame(spark, [(f.name, "string") for f in FILES.fields], files), root, "files", run)
    publish(spark, root, run, before.runs[-1] if before.runs else None)
    return run


def record_counts(spark: SparkSession, root: str) -> DataFrame:
    """The number of rows of each result of the last published run."""
    return published(spark, root).last("counts", COUNTS)
