"""Display labels, computed on the JVM with ``format_number``.

``format_number`` rounds the exact binary value of a double half-to-even, which
is how the labels have always been printed; ``format_string('%.2f')`` and
``bround`` round differently on some inputs. Each function takes column names.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .sql import ident, text

# Suffixes for thousands, millions, billions and trillions.
MAGNITUDE_SUFFIXES = ("", " K", " M", " B", " T")


def magnitude_label(value: str) -> Column:
    """Short label with two decimals and a K, M, B or T suffix.

    The exponent is ``floor(log10(|n|) / 3)`` clamped to 0..4 (0 for zero) and
    is chosen before rounding, so 999999 prints ``1000.00 K``. NULL gives NULL.
    """
    n = f"CAST({ident(value)} AS DOUBLE)"
    exponent = f"(CASE WHEN {n} = 0 THEN 0 ELSE least(4, greatest(0, CAST(floor(log10(abs({n})) / 3) AS INT))) END)"
    suffixes = ", ".join(text(s) for s in MAGNITUDE_SUFFIXES)
    scaled = f"translate(format_number({n} / pow(1000D, {exponent}), 2), ',', '')"
    return F.expr(f"CASE WHEN {n} IS NOT NULL THEN concat({scaled}, element_at(array({suffixes}), {exponent} + 1)) END")


def share_label(part: str, share_value: str) -> Column:
    """Percentage with one decimal: ``0%`` for a zero part, NULL for a NULL share."""
    p, s = ident(part), ident(share_value)
    return F.expr(
        f"CASE WHEN {p} = 0 THEN '0%' WHEN {s} IS NULL THEN NULL "
        f"ELSE concat(translate(format_number({s}, 1), ',', ''), '%') END"
    )
