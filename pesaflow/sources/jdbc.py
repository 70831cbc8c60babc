"""Reading a table from a relational database.

The caller supplies the JDBC URL and credentials; nothing is stored. Large
tables are read in parallel, either split on a numeric column into
``num_partitions`` ranges or by a list of ``predicates`` (one task each).
Filters applied to the result are pushed into the database's query but never
change the rows returned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def jdbc_options(
    url: str,
    table: str,
    user: str | None = None,
    password: str | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
    **extra: str,
) -> dict[str, str]:
    """Options for ``spark.read.format("jdbc")``; a split read needs all four split settings."""
    opts = {"url": url, "dbtable": table, "fetchsize": str(fetch_size)}
    if user is not None:
        opts["user"] = user
    if password is not None:
        opts["password"] = password
    split = (partition_column, lower_bound, upper_bound, num_partitions)
    if any(v is not None for v in split):
        if any(v is None for v in split):
            raise ValueError("a split read needs partition_column, lower_bound, upper_bound and num_partitions")
        opts.update(
            partitionColumn=partition_column,
            lowerBound=str(lower_bound),
            upperBound=str(upper_bound),
            numPartitions=str(num_partitions),
        )
    opts.update({k: str(v) for k, v in extra.items()})
    return opts


def read_database_table(
    spark: SparkSession,
    url: str,
    table: str,
    user: str | None = None,
    password: str | None = None,
    predicates: Sequence[str] | None = None,
    **split: object,
) -> DataFrame:
    """Read ``table`` unchanged: every row as often as stored, NULL and empty text kept apart."""
    if predicates:
        props = {k: v for k, v in jdbc_options(url, table, user, password).items() if k not in ("url", "dbtable")}
        return spark.read.jdbc(url, table, predicates=list(predicates), properties=props)
    return spark.read.format("jdbc").options(**jdbc_options(url, table, user, password, **split)).load()
