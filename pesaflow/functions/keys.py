"""Date and time keys.

Provider systems stamp days as ``yyyyMMdd`` text and times as ``yyyyMMddHHmmss``
digits, both wall-clock without a zone. The expressions here turn them into
``DATE`` and ``TIMESTAMP_NTZ`` with integer arithmetic and ``try_`` builders, so
results never depend on the session time zone and bad values become NULL
instead of failing the job. Each takes a column name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .sql import ident


def day_from_tdate(tdate: str) -> Column:
    """``yyyyMMdd`` text as a DATE; NULL unless eight digits forming a real date."""
    t = ident(tdate)
    return F.expr(f"CASE WHEN {t} RLIKE '^[0-9]{{8}}\\\\z' THEN try_to_date({t}, 'yyyyMMdd') END")


def ts_from_transaction_date(transaction_date: str) -> Column:
    """``yyyyMMddHHmmss`` digits as a TIMESTAMP_NTZ; NULL unless a real date and time.

    Values with other than fourteen digits (such as a bare ``yyyyMMdd``) are NULL.
    """
    v = ident(transaction_date)

    def part(div: int, mod: int) -> str:
        return f"CAST(div({v}, {div}) % {mod} AS INT)"

    built = (
        f"try_make_timestamp_ntz({part(10_000_000_000, 10_000)}, {part(100_000_000, 100)}, "
        f"{part(1_000_000, 100)}, {part(10_000, 100)}, {part(100, 100)}, CAST({part(1, 100)} AS DECIMAL(16,6)))"
    )
    # make_timestamp accepts second 60 as the next minute; a stamp never carries it.
    guard = f"{v} BETWEEN 10000000000000 AND 99999999999999 AND {v} % 100 < 60"
    return F.expr(f"CASE WHEN {guard} THEN {built} END")


def compact_date_key(text: str) -> Column:
    """Delete ``-``, ``:``, spaces and ``.``, then read the rest as a 64-bit integer.

    ``2018-05-01 13:04:05`` gives 20180501130405. Text that is not all ASCII
    digits after deletion, or does not fit a signed 64-bit integer, gives NULL.
    The digits are not checked as a date.
    """
    stripped = f"translate({ident(text)}, '-: .', '')"
    return F.expr(f"CASE WHEN {stripped} RLIKE '^[0-9]+\\\\z' THEN try_cast({stripped} AS BIGINT) END")


def midnight_key(moment: str) -> Column:
    """The ``yyyyMMddHHmmss`` key of the midnight starting the day of a date or NTZ timestamp."""
    d = f"to_date({ident(moment)})"
    return F.expr(f"(CAST(year({d}) AS BIGINT) * 10000 + month({d}) * 100 + dayofmonth({d})) * 1000000")


def midnight_key_of_text(text: str) -> Column:
    """Midnight key of a day written ``yyyy-MM-dd``; NULL unless a real date in that form."""
    t = ident(text)
    d = f"CASE WHEN {t} RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\\\\z' THEN try_to_date({t}, 'yyyy-MM-dd') END"
    return F.expr(f"(CAST(year({d}) AS BIGINT) * 10000 + month({d}) * 100 + dayofmonth({d})) * 1000000")
