"""Shared text of the reference SQL (DuckDB) that sits beside each query."""

from __future__ import annotations

# The four timestamp columns of the source table, in table order.
SOURCE_TIMESTAMPS = ["gbtt_timestamp", "planned_timestamp", "original_loc_timestamp", "actual_timestamp"]


def naive_utc(sql: str, columns: list[str]) -> str:
    """Wrap reference SQL so the named timestamp columns come out as UTC wall-clock values.

    Zone-free timestamps compare equal however a reader renders zones; the
    column order of ``sql`` is kept.
    """
    replaced = ", ".join(f"timezone('UTC', {c}) AS {c}" for c in columns)
    return f"SELECT * REPLACE ({replaced}) FROM ({sql})"
