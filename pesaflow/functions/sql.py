"""Helpers for writing column expressions as Spark SQL text.

A fixed expression written as SQL is parsed once on the JVM; built from
``pyspark.sql.functions`` calls it costs one round trip per node.
"""

from __future__ import annotations


def ident(name: str) -> str:
    """A column name as a quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """A string as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
