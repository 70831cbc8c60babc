"""Validation of user arguments before any data is read.

Bad periods, phone terms and choices raise ``ValueError`` on the Python side,
so a typo never turns into a silently empty Spark job.
"""

from __future__ import annotations

import datetime as dt
import re

_ISO_DAY = re.compile(r"^\d{4}-\d{2}-\d{2}$")
_INTEGER = re.compile(r"^[+-]?\d+$")


def parse_day(value: str | dt.date) -> dt.date:
    """A day given as a ``date`` or as ``yyyy-MM-dd`` text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    if not isinstance(value, str) or not _ISO_DAY.match(value):
        raise ValueError(f"expected a day as yyyy-MM-dd, got {value!r}")
    try:
        return dt.date.fromisoformat(value)
    except ValueError:
        raise ValueError(f"not a calendar day: {value!r}") from None


def period(start: str | dt.date, end: str | dt.date) -> tuple[dt.date, dt.date]:
    """Both ends of a period, inclusive. A reversed period is allowed and matches nothing."""
    return parse_day(start), parse_day(end)


def trailing(as_of: str | dt.date | None, days: int) -> tuple[dt.date, dt.date]:
    """From ``days`` days before ``as_of`` through ``as_of``; ``as_of`` defaults to today."""
    if days < 0:
        raise ValueError("days must not be negative")
    end = dt.date.today() if as_of is None else parse_day(as_of)
    return end - dt.timedelta(days=days), end


def day_key(day: dt.date) -> int:
    """``yyyyMMdd`` as an integer."""
    return day.year * 10000 + day.month * 100 + day.day


def midnight_key(day: dt.date) -> int:
    """The ``yyyyMMddHHmmss`` key of the midnight that starts ``day``."""
    return day_key(day) * 1_000_000


def last_second_key(day: dt.date) -> int:
    """The ``yyyyMMddHHmmss`` key of the last second of ``day``."""
    return midnight_key(day) + 235959


def phone_term(term: str | int | None) -> str | None:
    """The digits a phone search looks for, or ``None`` for no phone filter.

    The term is read as an integer, as the search form always did: outer spaces,
    a leading ``+`` and leading zeros drop, so ``0712345678`` looks for
    ``712345678`` and also finds ``255712345678``. Other text is an error.
    """
    if term is None:
        return None
    if isinstance(term, bool):
        raise ValueError("phone term must be digits")
    if isinstance(term, int):
        return str(term)
    text = term.strip()
    if text == "":
        return None
    if not _INTEGER.match(text):
        raise ValueError(f"phone term must be an integer, got {term!r}")
    return str(int(text))
