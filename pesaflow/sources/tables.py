"""Readers of the provider tables.

Each source is read with its fixed schema after checking the files against it.
Daily summaries come as one table with a ``source`` column; transaction feeds
come as one table per provider in one of three layouts. ``normalize`` and
``tag`` bring both onto the canonical column names with a ``provider`` label.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .. import providers as reg
from ..functions.keys import day_from_tdate
from ..functions.sql import ident, text
from ..schemas import CHARGES, DAILY_REPORTS, OPERATION_LOOKUP, STAFF_LOGINS, STAFF_REQUESTS, STAFFS, feed_schema


class SchemaMismatch(ValueError):
    """A source file does not have the columns and types of its layout."""


@dataclass(frozen=True)
class TableFolder:
    """A folder holding one Parquet table (file or folder) per name: ``<root>/<name>.parquet``."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"


def misfits(spark: SparkSession, paths: list[str], schema: StructType) -> DataFrame:
    """The Parquet files (``file``) whose own columns or types differ from a layout, with the ``problem``.

    Tasks read the files' footers side by side. Where the storage is one that only
    Spark can open, they get the files' contents from it instead.
    """
    expected = {f.name: f.dataType.simpleString() for f in schema.fields}
    listing = spark.read.format("binaryFile").load(paths).select("path", "content")
    first = listing.select("path").first()
    try:
        FileSystem.from_uri(first["path"].replace("file:/", "file:///", 1) if first else "file:///")
        listing = listing.select("path", F.lit(None).cast("binary").alias("content"))
    except (pa.ArrowInvalid, OSError):
        pass

    def check(frames):
        import io

        import pandas
        import pyarrow.parquet
        from pyarrow.fs import FileSystem
        from pyspark.sql.pandas.types import from_arrow_type

        for frame in frames:
            found = []
            for path, content in zip(frame["path"], frame["content"], strict=True):
                if content is None:
                    system, place = FileSystem.from_uri(path.replace("file:/", "file:///", 1))
                    with system.open_input_file(place) as file:
                        own = pyarrow.parquet.read_schema(file)
                else:
                    own = pyarrow.parquet.read_schema(io.BytesIO(content))
                kinds = {f.name: from_arrow_type(f.type, prefer_timestamp_ntz=True).simpleString() for f in own if f.name in expected}
                wrong = [f"{n} is {kinds[n]}, expected {t}" if n in kinds else f"missing column {n}" for n, t in expected.items() if kinds.get(n) != t]
                if wrong:
                    found.append((path, "; ".join(wrong)))
            yield pandas.DataFrame(found, columns=["file", "problem"])

    return listing.mapInPandas(check, "file string, problem string")


def read_checked(spark: SparkSession, path: str | list[str], schema: StructType) -> DataFrame:
    """Read Parquet with a fixed schema, after checking every file's own schema against it.

    Extra columns in the files are ignored; a missing column or a different type in
    any file raises ``SchemaMismatch`` instead of yielding a column of NULLs.
    """
    paths = [path] if isinstance(path, str) else list(path)
    files = spark.read.parquet(*paths)
    found = {f.name: f.dataType for f in files.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(f"{field.name} is {found[field.name].simpleString()}, expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{', '.join(paths)}: " + "; ".join(problems))
    # One file's schema is what Spark has just read.
    if len(files.inputFiles()) > 1:
        wrong = misfits(spark, paths, schema).limit(10).collect()
        if wrong:
            raise SchemaMismatch("; ".join(f"{w['file']}: {w['problem']}" for w in wrong))
    return files.select(*[F.col(f"`{f.name}`") for f in schema.fields])


def provider_of_source(source: str = "source") -> Column:
    """The provider label for a table prefix (``halotel`` is Viettel); NULL if unknown."""
    cases = " ".join(f"WHEN {text(p.source)} THEN {text(p.label)}" for p in reg.PROVIDERS)
    return F.expr(f"CASE {ident(source)} {cases} END")


def tag_provider(daily_reports: DataFrame) -> DataFrame:
    """Add ``provider`` to raw daily summary rows, all original columns unchanged."""
    return daily_reports.withColumn("provider", provider_of_source("source"))


def read_daily_reports(spark: SparkSession, path: str | list[str]) -> DataFrame:
    return read_checked(spark, path, DAILY_REPORTS)


def daily_from_raw(raw: DataFrame) -> DataFrame:
    """Canonical daily rows, invalid days kept as NULL: provider, day and the measures."""
    return raw.select(
        provider_of_source("source").alias("provider"),
        day_from_tdate("tdate").alias("day"),
        "products_brand",
        "operation_type",
        "tr_count",
        "sum_amount",
        "sum_fee",
    )


def scan_daily_reports(spark: SparkSession, path: str | list[str], provider: str | None = None) -> DataFrame:
    """One provider's (or every provider's) daily rows with a typed day.

    Every row is kept, also those whose day is NULL; no filter on day or type.
    """
    raw = read_daily_reports(spark, path)
    if provider is not None:
        raw = raw.where(F.col("source") == F.lit(reg.by_label(provider).source))
    return daily_from_raw(raw)


def scan_transactions(spark: SparkSession, path: str | list[str], provider: str) -> DataFrame:
    """One provider's feed in its own layout, with the file schema checked."""
    return read_checked(spark, path, feed_schema(reg.by_label(provider)))


def normalize_transactions(feed: DataFrame, provider: str) -> DataFrame:
    """Map a feed in its provider's layout onto the canonical transaction columns."""
    p = reg.by_label(provider)
    return feed.select(
        F.col(p.id_column).alias("transaction_id"),
        F.col("transaction_date"),
        F.col(p.sender_column).alias("sender"),
        F.col("destination_msisdn").alias("recipient"),
        F.col("credited_amount").alias("amount"),
        F.col("products_brand"),
    )


def provider_transactions(spark: SparkSession, path: str | list[str], provider: str) -> DataFrame:
    """One feed, normalized and tagged with its provider label."""
    feed = normalize_transactions(scan_transactions(spark, path, provider), provider)
    return feed.select(F.lit(provider).alias("provider"), *feed.columns)


def union_transactions(
    spark: SparkSession,
    tables: TableFolder,
    providers: str | Iterable[str] | None = None,
) -> DataFrame:
    """All chosen feeds as one provider-tagged set; repeats and shared ids are kept.

    Only the chosen providers' files are read, so a one-provider search scans
    one feed.
    """
    chosen = reg.resolve(providers)
    parts = [provider_transactions(spark, tables.path(reg.by_label(label).feed_table), label) for label in chosen]
    return reduce(DataFrame.unionByName, parts)


def read_operation_lookup(spark: SparkSession, path: str) -> DataFrame:
    return read_checked(spark, path, OPERATION_LOOKUP)


def read_staffs(spark: SparkSession, path: str) -> DataFrame:
    return read_checked(spark, path, STAFFS)


def read_staff_logins(spark: SparkSession, path: str) -> DataFrame:
    return read_checked(spark, path, STAFF_LOGINS)


def read_staff_requests(spark: SparkSession, path: str) -> DataFrame:
    return read_checked(spark, path, STAFF_REQUESTS)


def read_charges(spark: SparkSession, path: str | list[str]) -> DataFrame:
    return read_checked(spark, path, CHARGES)
