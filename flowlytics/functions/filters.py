"""Filters for flat tables, specified as plain values so that they can also be loaded from JSON.

A filter maps column names to conditions, which are combined with AND. A condition is a value, a
list of values or, for timestamp columns, a range ``{"after": ..., "before": ...}`` in which both
bounds are optional. Values must match exactly, and nulls never match.
"""

from collections.abc import Collection, Mapping
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from flowlytics.functions.dates import as_utc, in_time_range

Filter = Mapping[str, object]


def build_filter_condition(schema: StructType, filter_spec: Filter | None) -> Column:
    """Build a row predicate from a filter. A key like ``contact`` falls back to ``contact_uuid``.

    Raises ValueError for an unknown column or invalid range bounds.
    """
    condition = F.lit(True)
    for given, values in (filter_spec or {}).items():
        name = next(
            (col for col in (given, f"{given}_uuid") if col in schema.names), None
        )
        if name is None:
            raise ValueError(
                f"There is no column {given!r} to filter by, only {schema.names}"
            )
        is_timestamp = schema[name].dataType == TimestampType()
        condition &= F.isnotnull(name) & _column_predicate(name, is_timestamp, values)
    return condition


def _column_predicate(name: str, is_timestamp: bool, values: object) -> Column:
    if isinstance(values, Mapping):
        if not is_timestamp or not values.keys() <= {"after", "before"}:
            raise ValueError(
                f"Only a time takes bounds, 'after' and 'before': {name}={values}"
            )
        return in_time_range(
            name,
            _parse_timestamp(values.get("after")),
            _parse_timestamp(values.get("before")),
        )
    allowed_values = (
        values
        if isinstance(values, Collection) and not isinstance(values, str)
        else [values]
    )
    return F.col(name).isin(
        [_parse_timestamp(value) if is_timestamp else value for value in allowed_values]
    )


def _parse_timestamp(value: datetime | str | None) -> datetime | None:
    if value is None:
        return None
    return as_utc(datetime.fromisoformat(value) if isinstance(value, str) else value)
