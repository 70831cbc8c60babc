"""Staff table operators: directory, search, lookup and a bulk access audit.

The staff table is keyed by ``username``. Lookups pre-aggregate the key side
(``distinct``) so a username repeated many times collapses before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import STAFF_COLUMNS
from .ordering import number_rows

# Columns staff can be searched by.
SEARCHABLE_COLUMNS = ("username", "firstname", "surname", "level", "organization")


def staff_directory(staffs: DataFrame) -> DataFrame:
    """All staff with full name, display phone and whether the status is exactly ``Unblocked``.

    The full name joins first, other and surname with single spaces, skipping
    NULL or empty parts (as stored, not trimmed). The display phone is ``0``
    followed by the stored phone; NULL stays NULL.
    """
    parts = F.array("firstname", "othernames", "surname")
    present = F.filter(parts, lambda x: x.isNotNull() & (x != F.lit("")))
    return staffs.select(
        "username",
        F.array_join(present, " ").alias("full_name"),
        F.concat(F.lit("0"), F.col("phone")).alias("phone"),
        "email",
        "level",
        "sex",
        "status",
        F.coalesce(F.col("status") == F.lit("Unblocked"), F.lit(False)).alias("is_unblocked"),
        "organization",
    )


def staff_search(staffs: DataFrame, column: str, keyword: str) -> DataFrame:
    """Staff whose ``column`` equals ``keyword`` exactly; only searchable columns are allowed."""
    if column not in SEARCHABLE_COLUMNS:
        raise ValueError(f"cannot search staff by {column!r}; use one of {', '.join(SEARCHABLE_COLUMNS)}")
    if keyword is None or keyword == "":
        raise ValueError("a search keyword is required")
    return staffs.where(F.col(column) == F.lit(keyword)).select(*STAFF_COLUMNS)


def staff_lookup(staffs: DataFrame, usernames: DataFrame) -> DataFrame:
    """Full staff rows for the usernames in ``usernames`` (column ``username``), each row once."""
    keys = usernames.select("username").where(F.col("username").isNotNull()).distinct()
    return staffs.join(keys, "username", "left_semi").select(*STAFF_COLUMNS)


def account_status(staffs: DataFrame, logins: DataFrame) -> DataFrame:
    """For every username in either table: ``no_account``, ``no_profile``, ``blocked`` or ``active``.

    No login row gives ``no_account``; a login without a staff row gives
    ``no_profile``; status exactly ``Blocked`` gives ``blocked``; any other
    status, NULL included, gives ``active``. Passwords are not checked.
    """
    login_names = logins.select("username").where(F.col("username").isNotNull()).distinct().withColumn(
        "__login", F.lit(True)
    )
    profiles = staffs.select("username", "firstname", "surname", "level", "status").withColumn("__staff", F.lit(True))
    both = profiles.join(login_names, "username", "full_outer")
    outcome = (
        F.when(F.col("__login").isNull(), F.lit("no_account"))
        .when(F.col("__staff").isNull(), F.lit("no_profile"))
        .when(F.col("status") == F.lit("Blocked"), F.lit("blocked"))
        .otherwise(F.lit("active"))
    )
    return both.select("username", outcome.alias("outcome"), "firstname", "surname", "level")


def number_staff_rows(staffs: DataFrame) -> DataFrame:
    """Staff rows with ``sn`` 1..N in ascending username order (by code point)."""
    return number_rows(staffs.select(*STAFF_COLUMNS), [F.col("username").asc_nulls_first()])
