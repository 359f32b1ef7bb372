"""Scalar column functions: time parts, distances, nested predictions, text helpers.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation.  Time functions read ``timestamp_ntz`` values as UTC wall time and do not
depend on the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radius in metres used by the rental examples' distance column.
EARTH_RADIUS_M = 6371010.0

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(value) -> Column:
    """A ``timestamp_ntz`` literal from a datetime or an ISO string (UTC wall time)."""
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    return F.expr(f"TIMESTAMP_NTZ'{value}'")


def to_epoch_seconds(value) -> int:
    """Whole epoch seconds of a datetime or ISO string read as UTC (floor)."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return int(value.timestamp() // 1)


def epoch_seconds(c) -> Column:
    """Whole seconds since 1970-01-01 of a ``timestamp_ntz`` (or timestamp) column."""
    c = _col(c).cast("timestamp_ntz")
    return F.timestamp_diff("SECOND", F.expr(_EPOCH_NTZ), c)


def time_parts(c, prefix: str) -> list[Column]:
    """Month (1-12), hour (0-23), weekday (1 = Sunday .. 7) and epoch seconds."""
    c = _col(c)
    return [
        F.month(c).cast("bigint").alias(f"{prefix}_month"),
        F.hour(c).cast("bigint").alias(f"{prefix}_hour"),
        F.dayofweek(c).cast("bigint").alias(f"{prefix}_day"),
        epoch_seconds(c).cast("bigint").alias(f"{prefix}_timestamp"),
    ]


def month_text(c) -> Column:
    """'YYYY-MM' of a timestamp column."""
    return F.date_format(_col(c), "yyyy-MM")


def haversine_m(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in metres on a sphere of radius 6,371,010 m."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dlat = p2 - p1
    dlon = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(a))


def short_number(c, places: int = 2) -> Column:
    """Round to ``places`` decimals and print without trailing zeros or a bare point."""
    r = F.round(_col(c).cast("double"), places) + F.lit(0.0)
    s = r.cast("string")
    s = F.regexp_replace(s, r"(\.[0-9]*?)0+$", "$1")
    return F.regexp_replace(s, r"\.$", "")


def loc_cross(lat1, lon1, lat2, lon2) -> Column:
    """'POINT(lon lat)POINT(lon lat)' of start then end, rounded to 2 places."""
    return F.concat(
        F.lit("POINT("), short_number(lon1), F.lit(" "), short_number(lat1), F.lit(")"),
        F.lit("POINT("), short_number(lon2), F.lit(" "), short_number(lat2), F.lit(")"))


def first_prediction(c) -> Column:
    """Value of the first element of a nested prediction array; null when empty."""
    return F.get(_col(c), 0).getField("tables").getField("value")


def strip_nul(c) -> Column:
    """Remove every NUL character; a null text becomes ''."""
    return F.translate(F.coalesce(_col(c), F.lit("")), "\u0000", "")


def rewrite_url(c, host: str, prefix: str) -> Column:
    """Replace the longest leading part ending with ``host + '/'`` by ``prefix``."""
    pattern = r"(?s)^.*\Q" + host + r"/\E"
    replacement = prefix.replace("\\", "\\\\").replace("$", "\\$")
    return F.regexp_replace(_col(c), pattern, replacement)


def b64_json_request(struct_col: Column) -> Column:
    """A JSON scoring request ``{"instances": [{"input": {"b64": B}}]}``.

    ``B`` is the standard base64 of the UTF-8 JSON text of the record, with the line
    breaks that Spark's ``base64`` inserts every 76 characters removed.
    """
    payload = F.regexp_replace(F.base64(F.encode(F.to_json(struct_col), "UTF-8")), r"[\r\n]", "")
    return F.to_json(F.struct(F.array(F.struct(F.struct(payload.alias("b64")).alias("input")))
                              .alias("instances")))
