"""The provider registry.

A provider is configuration, not code: its display label, the prefix of its
tables (also the ``source`` value in the daily summaries) and the names its
feed uses for the transaction id and the sender. Adding a seventh provider means
adding one line here.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass


@dataclass(frozen=True)
class Provider:
    label: str
    source: str
    id_column: str
    sender_column: str

    @property
    def feed_table(self) -> str:
        return f"{self.source}_transactions"


# The six providers: display label, table prefix, feed id column, feed sender column.
# The halotel tables belong to the provider shown as Viettel.
PROVIDERS: tuple[Provider, ...] = (
    Provider("Airtel", "airtel", "order_id", "account_msisdn"),
    Provider("Vodacom", "vodacom", "transaction_id", "account_msisdn"),
    Provider("Tigo", "tigo", "transaction_id", "customer_msisdn"),
    Provider("Viettel", "halotel", "order_id", "account_msisdn"),
    Provider("Zantel", "zantel", "order_id", "account_msisdn"),
    Provider("TTCL", "ttcl", "order_id", "account_msisdn"),
)

LABELS: tuple[str, ...] = tuple(p.label for p in PROVIDERS)

# Display sequences of the provider blocks in each product.
DASHBOARD_ORDER: tuple[str, ...] = ("Airtel", "Vodacom", "Tigo", "Viettel", "Zantel", "TTCL")
SEARCH_ORDER: tuple[str, ...] = ("TTCL", "Zantel", "Viettel", "Tigo", "Airtel", "Vodacom")
REPORT_ORDER: tuple[str, ...] = ("TTCL", "Zantel", "Vodacom", "Airtel", "Tigo", "Viettel")

# Choices that mean "every provider".
ALL_CHOICES = ("All", "")

_BY_LABEL = {p.label: p for p in PROVIDERS}
_BY_SOURCE = {p.source: p for p in PROVIDERS}


def by_label(label: str) -> Provider:
    try:
        return _BY_LABEL[label]
    except KeyError:
        raise ValueError(f"unknown provider {label!r}; expected one of {', '.join(LABELS)}") from None


def by_source(source: str) -> Provider:
    try:
        return _BY_SOURCE[source]
    except KeyError:
        raise ValueError(f"unknown provider source {source!r}") from None


def resolve(choice: str | Iterable[str] | None) -> tuple[str, ...]:
    """Turn a provider choice into labels, in registry order.

    ``None``, ``"All"`` or ``""`` choose every provider; a label or a list of
    labels chooses those. An unknown label raises ``ValueError`` before any data
    is read.
    """
    if choice is None or (isinstance(choice, str) and choice in ALL_CHOICES):
        return LABELS
    names = [choice] if isinstance(choice, str) else list(choice)
    if not names or any(n in ALL_CHOICES for n in names):
        return LABELS
    wanted = {by_label(n).label for n in names}
    return tuple(label for label in LABELS if label in wanted)
