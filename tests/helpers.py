"""Small movement frames built by the tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from trackside.schemas import COMPANIES_SCHEMA, MOVEMENT_NAMES, MOVEMENTS_SCHEMA

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def movement(**values):
    """A movement row: ARRIVAL, AUTOMATIC, not off route, other columns NULL unless given."""
    base = {"event_type": "ARRIVAL", "event_source": "AUTOMATIC", "offroute_ind": False}
    base.update(values)
    return tuple(base.get(name) for name in MOVEMENT_NAMES)


def movements_df(spark, rows):
    return spark.createDataFrame(rows, MOVEMENTS_SCHEMA)


def companies_df(spark, rows):
    return spark.createDataFrame(rows, COMPANIES_SCHEMA)
