"""Fixed schemas of the source tables and of the canonical tables.

Sources are read with these schemas and checked against them, so a file whose
columns drifted is an error instead of a silent column of NULLs.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from .providers import Provider

MONEY = DecimalType(20, 2)
TOTAL_MONEY = DecimalType(30, 2)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


DAILY_REPORTS = _struct(
    ("source", StringType()),
    ("tdate", StringType()),
    ("products_brand", StringType()),
    ("operation_type", StringType()),
    ("tr_count", LongType()),
    ("sum_amount", MONEY),
    ("sum_fee", MONEY),
)


def feed_schema(provider: Provider) -> StructType:
    """Schema of one provider's transaction feed, in its own layout."""
    return _struct(
        (provider.id_column, StringType()),
        ("transaction_date", LongType()),
        (provider.sender_column, StringType()),
        ("destination_msisdn", StringType()),
        ("credited_amount", MONEY),
        ("products_brand", StringType()),
    )


OPERATION_LOOKUP = _struct(
    ("products_brand", StringType()),
    ("operation_type", StringType()),
    ("_from", StringType()),
    ("_to", StringType()),
)

STAFF_COLUMNS = (
    "username",
    "firstname",
    "othernames",
    "surname",
    "sex",
    "phone",
    "email",
    "level",
    "status",
    "organization",
)
STAFFS = _struct(*((c, StringType()) for c in STAFF_COLUMNS))

STAFF_LOGINS = _struct(("username", StringType()), ("password", StringType()))

#: Versions of staff rows: the request that made each, and from when to when it held.
STAFF_HISTORY = _struct(
    ("request_id", LongType()),
    *((c, StringType()) for c in STAFF_COLUMNS),
    ("previous_username", StringType()),
    ("valid_from", TimestampNTZType()),
    ("valid_to", TimestampNTZType()),
)

STAFF_REQUESTS = _struct(
    ("request_id", LongType()),
    ("submitted_at", TimestampNTZType()),
    ("action", StringType()),
    ("old_username", StringType()),
    *((c, StringType()) for c in STAFF_COLUMNS),
    ("password", StringType()),
)

CHARGES = _struct(("reference", StringType()), ("operation_type", StringType()), ("fee", MONEY))

# Canonical daily summaries: one provider-tagged table with a typed day.
DAILY = _struct(
    ("provider", StringType()),
    ("day", DateType()),
    ("products_brand", StringType()),
    ("operation_type", StringType()),
    ("tr_count", LongType()),
    ("sum_amount", MONEY),
    ("sum_fee", MONEY),
)

# Canonical transactions, before and after time validation.
TRANSACTION_COLUMNS = (
    "transaction_id",
    "transaction_date",
    "sender",
    "recipient",
    "amount",
    "products_brand",
)
TRANSACTIONS = _struct(
    ("provider", StringType()),
    ("transaction_id", StringType()),
    ("transaction_date", LongType()),
    ("sender", StringType()),
    ("recipient", StringType()),
    ("amount", MONEY),
    ("products_brand", StringType()),
    ("ts", TimestampNTZType()),
    ("day", DateType()),
)

__all__ = [
    "CHARGES",
    "DAILY",
    "DAILY_REPORTS",
    "MONEY",
    "OPERATION_LOOKUP",
    "STAFFS",
    "STAFF_COLUMNS",
    "STAFF_HISTORY",
    "STAFF_LOGINS",
    "STAFF_REQUESTS",
    "TOTAL_MONEY",
    "TRANSACTIONS",
    "TRANSACTION_COLUMNS",
    "feed_schema",
]
