"""Small literal DataFrames built from Spark SQL.

Literal rows (zero rows per provider, log entries) become one ``VALUES``
statement, parsed on the JVM into a local relation: one call from Python, and
no Python data shipped to the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession


def _literal(value: object) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, (int, Decimal)):
        return str(value)
    if isinstance(value, float):
        return repr(value) + "D"
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'")
        return f"'{escaped}'"
    raise TypeError(f"no literal for {type(value).__name__}")


def literal_frame(spark: SparkSession, schema: Sequence[tuple[str, str]], rows: Sequence[Sequence[object]]) -> DataFrame:
    """A DataFrame of the given rows; ``schema`` is (name, SQL type) pairs."""
    columns = ", ".join(f"CAST(c{i} AS {t}) AS `{n}`" for i, (n, t) in enumerate(schema))
    names = ", ".join(f"c{i}" for i in range(len(schema)))
    if not rows:
        nulls = ", ".join("NULL" for _ in schema)
        return spark.sql(f"SELECT {columns} FROM VALUES ({nulls}) AS t({names}) WHERE FALSE")
    values = ", ".join("(" + ", ".join(_literal(v) for v in row) + ")" for row in rows)
    return spark.sql(f"SELECT {columns} FROM VALUES {values} AS t({names})")
