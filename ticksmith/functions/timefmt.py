"""Time expressions: ISO-8601 event times, alert time text, trading days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TRADING_ZONE = "Europe/Warsaw"

# Accepted event-time text: date 'T' time, optional fraction, optional 'Z' or
# +hh:mm / -hh:mm offset.  No offset means UTC.
ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$"


def iso_to_millis(text: Column) -> Column:
    """ISO-8601 text to epoch milliseconds, cut toward zero; NULL if unusable.

    The shape is checked first because Spark's cast alone accepts looser text.
    The cast reads at most nine fraction digits (kept to microseconds), so
    further ones are cut off; without an offset the time is UTC.
    """
    short = F.when(F.length(text) < 30, text).otherwise(F.regexp_replace(text, r"(\.[0-9]{9})[0-9]+", "$1"))
    micros = F.unix_micros(F.when(text.rlike(ISO_INSTANT), short).try_cast("timestamp"))
    return F.call_function("div", micros, F.lit(1000))  # cuts toward zero


def millis_to_ts(ms: Column) -> Column:
    return F.timestamp_millis(ms)


def alert_time_text(ts_ms: Column) -> Column:
    """UTC text ``YYYY-MM-DDTHH:MM:SS[.ffffff]+00:00``; the fraction (six
    digits) is left out when the milliseconds are zero."""
    ts = F.timestamp_millis(ts_ms)
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.when(F.pmod(ts_ms, F.lit(1000)) != 0, F.date_format(ts, ".SSSSSS")).otherwise(F.lit(""))
    return F.concat(whole, frac, F.lit("+00:00"))


def trading_day(ts: Column) -> Column:
    """Calendar date of an instant in Warsaw time, summer time included."""
    return F.to_date(F.from_utc_timestamp(ts, TRADING_ZONE))


def trading_day_of_millis(ms: Column) -> Column:
    return trading_day(F.timestamp_millis(ms))


def minute_start(ms: Column) -> Column:
    """Start of the epoch-aligned minute holding an epoch-ms instant."""
    return ms - F.pmod(ms, F.lit(60000))
