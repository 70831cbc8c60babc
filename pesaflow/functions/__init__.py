"""Column expressions: keys, labels and shares, all native Spark functions."""

from .keys import compact_date_key, day_from_tdate, midnight_key, midnight_key_of_text, ts_from_transaction_date
from .labels import magnitude_label, share_label
from .shares import share

__all__ = [
    "compact_date_key",
    "day_from_tdate",
    "magnitude_label",
    "midnight_key",
    "midnight_key_of_text",
    "share",
    "share_label",
    "ts_from_transaction_date",
]
