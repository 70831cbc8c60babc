"""Sinks: CSV exports of reports, search results and the catalogue."""

__all__ = [
]
