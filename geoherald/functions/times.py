"""Arithmetic on ``timestamp_ntz`` columns that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def _epoch_micros(timestamp: str) -> str:
    return f"(({timestamp} - {_EPOCH}) DIV {_MICROSECOND})"


def epoch_millis(timestamp: str) -> Column:
    """Return the milliseconds since the Unix epoch, rounded down."""
    return expr(
        f"({_epoch_micros(timestamp)} - pmod({_epoch_micros(timestamp)}, 1000)) DIV 1000"
    )


def millis_between(start: str, end: str) -> Column:
    """Return the whole milliseconds from ``start`` to ``end``, assuming ``end >= start``."""
    return expr(f"({end} - {start}) DIV INTERVAL '0.001' SECOND")


def floor_to(timestamp: str, seconds: int) -> Column:
    """Round a timestamp down to the start of its window of ``seconds`` seconds."""
    return expr(
        f"{timestamp} - pmod({_epoch_micros(timestamp)}, {seconds * 1_000_000}L) * {_MICROSECOND}"
    )


def as_utc(instant: str) -> Column:
    """Convert an instant to a ``timestamp_ntz`` in UTC."""
    return expr(f"{_EPOCH} + unix_micros({instant}) * {_MICROSECOND}")


def utc_now() -> Column:
    return as_utc("current_timestamp()")
