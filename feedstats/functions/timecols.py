"""Time columns: store precision, aligned intervals and look-back bounds."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def to_store_precision(col: Column | str) -> Column:
    """Cut a timestamp to whole milliseconds, the precision the store keeps."""
    return F.date_trunc("millisecond", F.col(col) if isinstance(col, str) else col)


def floor_to_interval(col: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned interval of ``seconds`` holding the timestamp.

    Computed on epoch microseconds, so it does not depend on the session time
    zone and is exact for instants before 1970 as well.
    """
    c = F.col(col) if isinstance(col, str) else col
    micros = F.unix_micros(c)
    step = F.lit(seconds * MICROS_PER_SECOND).cast("long")
    return F.timestamp_micros(micros - F.pmod(micros, step))


def to_instant(value) -> Column:
    """A timestamp literal for an instant given as ISO text or a datetime.

    Text or datetimes without a zone are taken as UTC.
    """
    if isinstance(value, Column):
        return value
    if not isinstance(value, _dt.datetime):
        value = _dt.datetime.fromisoformat(str(value).strip())
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    epoch = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    delta = value - epoch
    micros = (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds
    return F.timestamp_micros(F.lit(micros).cast("long"))


def lookback_start(as_of=None, lookback_seconds: int = 60) -> Column:
    """Lower bound of the trailing look-back window ending at ``as_of``.

    ``as_of`` defaults to the current time. The window is inclusive at both
    ends: ``lookback_start <= created <= as_of``.
    """
    end = F.current_timestamp() if as_of is None else to_instant(as_of)
    return end - F.make_interval(secs=F.lit(lookback_seconds))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds, as a double, to the microsecond."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(a) - F.unix_micros(b)) / F.lit(float(MICROS_PER_SECOND))
