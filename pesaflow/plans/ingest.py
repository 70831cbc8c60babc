"""Ingestion of the provider sources into the canonical tables.

``ingest_daily`` and ``ingest_transactions`` are lazy: they give the canonical
rows and the quarantined rows (those without a valid day or time) as two
DataFrames over one scan definition. ``load_all_sources`` writes both canonical
tables and their quarantines into a new version folder and publishes the
version only after everything is written, so readers see either the old or the
new tables, never a mix.
"""

from __future__ import annotations

from collections.abc import Iterable
import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from .. import periods
from .. import providers as reg
from ..frames import literal_frame
from ..functions.keys import day_from_tdate, ts_from_transaction_date
from ..sources.tables import (
    TableFolder,
    provider_of_source,
    provider_transactions,
    read_daily_reports,
)
from ..schemas import DAILY_REPORTS, TRANSACTIONS
from ..session import new_run_dir
from ..storage import latest_version, publish, save

log = logging.getLogger(__name__)

DAILY_COLUMNS = ("provider", "day", "products_brand", "operation_type", "tr_count", "sum_amount", "sum_fee")
DAILY_TABLE = "provider string, day date, products_brand string, operation_type string, tr_count bigint, sum_amount decimal(20,2), sum_fee decimal(20,2)"
TXN_COLUMNS = (
    "provider",
    "transaction_id",
    "transaction_date",
    "sender",
    "recipient",
    "amount",
    "products_brand",
    "ts",
    "day",
)


@dataclass(frozen=True)
class Ingested:
    """Canonical rows and the rows set aside, from the same input.

    ``typed`` is every input row with its canonical columns and a ``loaded``
    flag, for writers that store both in one pass.
    """

    rows: DataFrame
    quarantine: DataFrame
    typed: DataFrame | None = None


def ingest_daily_frame(raw: DataFrame) -> Ingested:
    """Split raw daily summary rows into canonical rows and quarantine."""
    typed = raw.select(*raw.columns, provider_of_source("source").alias("provider"), day_from_tdate("tdate").alias("day"))
    rows = typed.where(F.col("day").isNotNull()).select(*DAILY_COLUMNS)
    quarantine = typed.where(F.col("day").isNull()).select(*raw.columns, "provider")
    return Ingested(rows, quarantine, typed.withColumn("loaded", F.col("day").isNotNull()))


def ingest_daily(spark: SparkSession, path: str | list[str]) -> Ingested:
    """Daily summaries as canonical rows (typed day, provider label) and quarantine."""
    return ingest_daily_frame(read_daily_reports(spark, path))


def daily_rows_for_period(
    spark: SparkSession,
    path: str | list[str],
    start=None,
    end=None,
    providers: str | Iterable[str] | None = None,
) -> DataFrame:
    """Canonical daily rows of a period and provider choice, read straight from the raw table.

    Besides the exact filter on the typed day, the raw ``tdate`` text is bounded
    by the same days as ``yyyyMMdd`` strings. Valid values are eight digits, so
    text order is day order and the extra bound removes no matching row. A
    provider choice becomes ``source IN (...)``. Both reach the Parquet scan as
    pushed filters and skip row groups.
    """
    raw = read_daily_reports(spark, path)
    chosen = reg.resolve(providers)
    if chosen != reg.LABELS:
        raw = raw.where(F.col("source").isin(*[reg.by_label(p).source for p in chosen]))
    if start is None or end is None:
        return ingest_daily_frame(raw).rows
    lo, hi = periods.period(start, end)
    raw = raw.where(F.col("tdate").between(F.lit(f"{periods.day_key(lo):08d}"), F.lit(f"{periods.day_key(hi):08d}")))
    rows = ingest_daily_frame(raw).rows
    return rows.where(F.col("day").between(F.lit(lo), F.lit(hi)))


def ingest_transactions_frame(union: DataFrame) -> Ingested:
    """Split provider-tagged normalized feed rows into canonical rows and quarantine."""
    ts = ts_from_transaction_date("transaction_date")
    typed = union.select(*union.columns, ts.alias("ts"), F.to_date(ts).alias("day"))
    rows = typed.where(F.col("ts").isNotNull()).select(*TXN_COLUMNS)
    quarantine = typed.where(F.col("ts").isNull()).select(*union.columns)
    flagged = typed.select(*TXN_COLUMNS, F.col("ts").isNotNull().alias("loaded"))
    return Ingested(rows, quarantine, flagged)


def ingest_transactions(
    spark: SparkSession,
    tables: TableFolder,
    providers: str | Iterable[str] | None = None,
) -> Ingested:
    """The six feeds, in their three layouts, as canonical transactions and quarantine."""
    parts = [
        provider_transactions(spark, tables.path(reg.by_label(label).feed_table), label)
        for label in reg.resolve(providers)
    ]
    return ingest_transactions_frame(reduce(DataFrame.unionByName, parts))


def _clustered(rows: DataFrame, *order: str) -> DataFrame:
    """Rows cut into ranges of an order and sorted inside.

    Files then cover narrow stretches of one provider's time, so period filters skip
    most of them by their statistics. The last columns tell busy moments apart, so
    that these can be split too.
    """
    return rows.repartitionByRange(*order).sortWithinPartitions(*order)


def write_daily(rows: DataFrame, path: str) -> None:
    """Write canonical daily rows in one folder per provider, clustered by day."""
    save(_clustered(rows, "provider", "day", "products_brand", "tr_count").write.partitionBy("provider"), path)


def write_quarantine(rows: DataFrame, path: str) -> None:
    save(rows.write, path)


TXN_QUARANTINE_COLUMNS = ("provider", "transaction_id", "transaction_date", "sender", "recipient", "amount", "products_brand")


def write_ingested_transactions(ingested: Ingested, path: str) -> tuple[str, str]:
    """Write canonical transactions and quarantine in one pass over the input.

    Rows land in ``<path>/status=loaded`` (canonical table) and
    ``<path>/status=quarantined``, each with one folder per provider. Returns
    both folders.
    """
    status = F.when(F.col("loaded"), F.lit("loaded")).otherwise(F.lit("quarantined")).alias("status")
    rows = ingested.typed.select(*TXN_COLUMNS, status)
    save(_clustered(rows, "status", "provider", "transaction_date", "transaction_id").write.partitionBy("status", "provider"), path)
    return f"{path}/status=loaded", f"{path}/status=quarantined"


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet folder that a partitioned writer leaves out when it has no rows."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
    return literal_frame(spark, [(f.name, f.dataType.simpleString()) for f in schema.fields], [])


def read_daily_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DAILY_TABLE).parquet(path).select(*DAILY_COLUMNS)


def read_daily_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(StructType([*DAILY_REPORTS.fields, StructField("provider", StringType())])).parquet(path)


def read_transactions_table(spark: SparkSession, path: str) -> DataFrame:
    table = read_or_empty(spark, path, TRANSACTIONS)
    return table.withColumn("day", F.col("day").cast("date")).select(*TXN_COLUMNS)


def read_transactions_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return read_or_empty(spark, path, TRANSACTIONS).select(*TXN_QUARANTINE_COLUMNS)


# ---------------------------------------------------------------- publishing


def published_version(spark: SparkSession, warehouse: str) -> str | None:
    """The folder of the latest published version, or ``None`` before the first load."""
    return latest_version(spark, warehouse)


def _publish(spark: SparkSession, warehouse: str, version: str) -> None:
    publish(spark, warehouse, version)


@dataclass(frozen=True)
class LoadResult:
    version: str
    daily: str
    daily_quarantine: str
    transactions: str
    transactions_quarantine: str
    counts: DataFrame


def load_all_sources(spark: SparkSession, tables: TableFolder, warehouse: str) -> LoadResult:
    """Ingest the daily summaries and all feeds, validate counts, then publish both tables together.

    Every run writes a new version folder below ``warehouse``; a stopped run
    leaves an unpublished folder that readers never see, and a rerun writes the
    same tables again. ``counts`` has one row per source table and provider.
    """
    import uuid

    version = f"{warehouse.rstrip('/')}/v-{uuid.uuid4().hex}"
    daily = ingest_daily(spark, tables.path("daily_reports"))
    txns = ingest_transactions(spark, tables)
    paths = version_paths(version)
    write_daily(daily.rows, paths["daily"])
    write_quarantine(daily.quarantine, paths["daily_quarantine"])
    write_ingested_transactions(txns, f"{version}/transaction_load")

    # Counted from the same scans that were written: files that arrive meanwhile belong to the next load.
    counts = load_counts(
        spark,
        daily.typed.select("provider"),
        read_daily_table(spark, paths["daily"]),
        read_daily_quarantine(spark, paths["daily_quarantine"]),
        txns.typed.select("provider"),
        read_transactions_table(spark, paths["transactions"]),
        read_transactions_quarantine(spark, paths["transactions_quarantine"]),
    ).cache()
    bad = counts.where(F.col("rows_read") != F.col("rows_loaded") + F.col("rows_quarantined")).count()
    if bad:
        raise RuntimeError(f"load of {version} does not add up; not published")
    _publish(spark, warehouse, version)
    return LoadResult(version=version, counts=counts, **paths)


def version_paths(version: str) -> dict[str, str]:
    """Folders of the four tables inside one load version."""
    return {
        "daily": f"{version}/daily",
        "daily_quarantine": f"{version}/daily_quarantine",
        "transactions": f"{version}/transaction_load/status=loaded",
        "transactions_quarantine": f"{version}/transaction_load/status=quarantined",
    }


@dataclass(frozen=True)
class Published:
    """The canonical tables of the latest published load."""

    daily: DataFrame
    transactions: DataFrame


def read_published(spark: SparkSession, warehouse: str) -> Published:
    """Both canonical tables of the latest version ``load_all_sources`` published.

    Both come from the same version, so a reader never mixes two loads. Filters
    on ``provider`` prune provider folders; day and time filters skip files and
    row groups, which the load clustered by time.
    """
    version = published_version(spark, warehouse)
    if version is None:
        raise FileNotFoundError(f"nothing published in {warehouse}")
    paths = version_paths(version)
    return Published(read_daily_table(spark, paths["daily"]), read_transactions_table(spark, paths["transactions"]))


def load_counts(
    spark: SparkSession,
    daily_read: DataFrame,
    daily_loaded: DataFrame,
    daily_quarantined: DataFrame,
    txn_read: DataFrame,
    txn_loaded: DataFrame,
    txn_quarantined: DataFrame,
) -> DataFrame:
    """Rows read, loaded and quarantined per source table and provider, zeros included."""

    def tagged(df: DataFrame, table: str, metric: str) -> DataFrame:
        return df.select(
            F.lit(table).alias("source_table"),
            F.col("provider"),
            F.lit(metric).alias("metric"),
        )

    parts = [
        tagged(daily_read, "daily", "rows_read"),
        tagged(daily_loaded, "daily", "rows_loaded"),
        tagged(daily_quarantined, "daily", "rows_quarantined"),
        tagged(txn_read, "transactions", "rows_read"),
        tagged(txn_loaded, "transactions", "rows_loaded"),
        tagged(txn_quarantined, "transactions", "rows_quarantined"),
    ]
    metrics = ("rows_read", "rows_loaded", "rows_quarantined")
    # One marker row per source table and provider, counted as no metric, gives the zeros.
    markers = literal_frame(
        spark,
        [("source_table", "string"), ("provider", "string"), ("metric", "string")],
        [(t, p, None) for t in ("daily", "transactions") for p in reg.LABELS],
    )
    everything = reduce(DataFrame.unionByName, parts).where(F.col("provider").isin(*reg.LABELS)).unionByName(markers)
    sums = [F.count(F.when(F.col("metric") == F.lit(m), F.lit(1))).cast("bigint").alias(m) for m in metrics]
    return everything.groupBy("source_table", "provider").agg(*sums)


def run_ingest_daily(spark: SparkSession, tables: TableFolder, out_dir: str | None = None) -> tuple[str, str, int]:
    """Write the canonical daily table and its quarantine; return both paths and the quarantined count."""
    out = out_dir or new_run_dir(spark, "ingest_daily_reports")
    ingested = ingest_daily(spark, tables.path("daily_reports"))
    write_daily(ingested.rows, f"{out}/daily")
    write_quarantine(ingested.quarantine, f"{out}/daily_quarantine")
    quarantined = read_daily_quarantine(spark, f"{out}/daily_quarantine").count()
    log.info("daily summaries: %d rows quarantined for an invalid day", quarantined)
    return f"{out}/daily", f"{out}/daily_quarantine", quarantined


def run_ingest_transactions(spark: SparkSession, tables: TableFolder, out_dir: str | None = None) -> tuple[str, str, int]:
    """Write the canonical transaction table and its quarantine; return both paths and the quarantined count."""
    out = out_dir or new_run_dir(spark, "ingest_transactions")
    loaded, aside = write_ingested_transactions(ingest_transactions(spark, tables), f"{out}/transactions")
    quarantined = read_transactions_quarantine(spark, aside).count()
    log.info("transactions: %d rows quarantined for an invalid time", quarantined)
    return loaded, aside, quarantined
