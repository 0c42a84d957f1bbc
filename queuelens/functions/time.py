"""Time buckets and zone shifts on zone-less (TIMESTAMP_NTZ) wall times.

Every function here is independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIX_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def hour_bucket(ts: Column) -> Column:
    """Floor a wall time to its hour.

    ``date_trunc`` would pass through a session-zone TIMESTAMP and shift hours
    that fall in a daylight-saving gap; rebuilding the value keeps it zone-less.
    """
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def utc_to_local(ts_utc: Column, zone: str) -> Column:
    """UTC wall time -> wall time in ``zone``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), ts_utc)


def local_to_utc(ts_local: Column, zone: str) -> Column:
    """Wall time in ``zone`` -> UTC wall time, in whole seconds."""
    utc = F.convert_timezone(F.lit(zone), F.lit("UTC"), ts_local)
    return F.make_timestamp_ntz(
        F.year(utc), F.month(utc), F.dayofmonth(utc), F.hour(utc), F.minute(utc),
        F.floor(F.second(utc)).cast("int"),
    )


def epoch_ms_to_local(ms: Column, zone: str) -> Column:
    """Epoch milliseconds (UTC) -> wall time in ``zone``."""
    utc = F.timestamp_add("MILLISECOND", ms, F.expr(_UNIX_EPOCH_NTZ))
    return utc_to_local(utc, zone)


def utc_instant(ts_utc: Column) -> Column:
    """UTC wall time (whole seconds) -> the TIMESTAMP it stands for."""
    return F.timestamp_seconds(F.timestamp_diff("SECOND", F.expr(_UNIX_EPOCH_NTZ), ts_utc))


def ntz_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal of a naive wall time, independent of the session zone.

    ``F.lit(datetime)`` makes a zoned TIMESTAMP from the driver's clock zone,
    and casting that to TIMESTAMP_NTZ goes through the session zone; a text
    literal cast straight to TIMESTAMP_NTZ does not.
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
