"""Writing outputs without removing anything the library did not write.

``save`` refuses to write into an existing folder unless this process wrote
that folder itself earlier in the same run; only then is the old output
replaced. Jobs therefore write each run into a fresh folder, and a folder that
came from a caller, a setting or the data is never deleted.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from .frames import literal_frame

_WRITTEN_IN_THIS_RUN: set[str] = set()


def _key(path: str) -> str:
    return path.rstrip("/")


def save(writer: DataFrameWriter, path: str, fmt: str = "parquet") -> str:
    """Write ``writer`` to ``path`` in ``fmt``; replaces only this run's own earlier output."""
    mode = "overwrite" if _key(path) in _WRITTEN_IN_THIS_RUN else "errorifexists"
    writer.mode(mode).format(fmt).save(path)
    _WRITTEN_IN_THIS_RUN.add(_key(path))
    return path


def written_in_this_run(path: str) -> bool:
    return _key(path) in _WRITTEN_IN_THIS_RUN


# ---------------------------------------------------------------- publishing versions

_LOG_SCHEMA = "version string, parent string, published_at bigint"


def _log(spark: SparkSession, path: str) -> list[tuple[int, str, str | None]]:
    """The publications below a folder, oldest first: time, version, and the version it was made from."""
    try:
        rows = spark.read.schema(_LOG_SCHEMA).json(f"{_key(path)}/_published").collect()
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return []
        raise
    return sorted((r["published_at"], r["version"], r["parent"]) for r in rows)


def publish(spark: SparkSession, path: str, version: str, parent: str | None = None) -> None:
    """Make a version visible by one more line in the publication log; the single-file commit is the switch."""
    entry = literal_frame(spark, [("version", "string"), ("parent", "string")], [(version, parent)])
    entry.withColumn("published_at", F.expr("unix_micros(current_timestamp())")).coalesce(1).write.mode("append").json(f"{_key(path)}/_published")


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The version published last, for results that each replace the one before."""
    log = _log(spark, path)
    return log[-1][1] if log else None


def accepted_versions(spark: SparkSession, path: str) -> list[str]:
    """The versions that build on one another, oldest first, for results that continue the one before.

    Of several that were made from the same version, the one that others build on counts,
    whatever the clocks said, and otherwise the one published first. The others are left
    out, and what they did is done again by the next run.
    """
    log = _log(spark, path)
    made_from: dict[str | None, list[str]] = {}
    for _, version, parent in log:
        made_from.setdefault(parent, []).append(version)
    order = list(made_from.get(None, []))
    for version in order:
        order.extend(made_from.get(version, []))
    followers: dict[str, int] = {}
    for version in reversed(order):
        followers[version] = max((1 + followers[v] for v in made_from.get(version, [])), default=0)
    accepted: list[str] = []
    while choice := made_from.get(accepted[-1] if accepted else None):
        accepted.append(max(choice, key=followers.__getitem__))
    return accepted


# ---------------------------------------------------------------- tables that runs add to


def save_run(rows: DataFrame, root: str, table: str, run: str, *by: str) -> None:
    """Write what a run adds to a table; nobody sees it before the run is published."""
    save(rows.write.partitionBy(*by) if by else rows.write, f"{_key(root)}/{table}/run={run}")


def read_runs(spark: SparkSession, root: str, table: str, runs: list[str], schema: StructType) -> DataFrame:
    """What some runs added to a table; no rows if they added none."""
    fields = [(f.name, f.dataType.simpleString()) for f in schema.fields]
    try:
        rows = spark.read.schema(StructType([*schema.fields, StructField("run", StringType())])).parquet(f"{_key(root)}/{table}")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return literal_frame(spark, fields, [])
    return rows.where(F.col("run").isin(runs)).select(*[name for name, _ in fields])
