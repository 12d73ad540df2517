"""Time helpers as Spark Column expressions.

All timestamps are ``TIMESTAMP_NTZ`` holding UTC wall-clock time, so no
expression here depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridflow.config import MARKET_TZ

# Text layout of times in the market feeds.
FEED_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
FEED_TIME_PATTERN = r"^\s*\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\s*$"

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_lit(value) -> Column:
    """A literal naive timestamp from text or a ``datetime``/``date``."""
    return F.lit(str(value)).cast("timestamp_ntz")


def minutes_between(start, end) -> Column:
    """Whole minutes from ``start`` to ``end`` (negative when reversed)."""
    return F.timestamp_diff("MINUTE", _col(start), _col(end))


def recency_key(at="ingested_at", seq="ingest_seq") -> Column:
    """One decimal that orders rows exactly as the pair ``(at, seq)`` does.

    ``max`` of a struct, or ``max_by`` with struct ordering, makes Spark fall
    back to sort-based aggregation; a decimal keeps the aggregation
    hash-based and partial before the shuffle.  The time counts
    microseconds since 1970 and the sequence is shifted into ``[0, 2^64)``,
    below the time's place value of ``10^20``.
    """
    micros = F.timestamp_diff("MICROSECOND", F.expr(EPOCH), _col(at).cast("timestamp_ntz"))
    shifted = _col(seq).cast("decimal(20,0)") + F.lit("9223372036854775808").cast("decimal(20,0)")
    place = F.lit("100000000000000000000").cast("decimal(21,0)")
    return (micros.cast("decimal(17,0)") * place + shifted).cast("decimal(38,0)")


def recency_of(df: DataFrame) -> Column:
    """What orders the rows of ``df`` by ingest time, then sequence: the decimal of
    :func:`recency_key`, or the pair itself where the sequence is a decimal, which
    has too many digits to share one with the time."""
    wide = dict(df.dtypes)["ingest_seq"].startswith("decimal")
    return F.struct("ingested_at", "ingest_seq") if wide else recency_key()


def epoch_minutes(ts) -> Column:
    """Minutes since 1970-01-01 of an NTZ timestamp, as a long."""
    return F.timestamp_diff("MINUTE", F.expr(EPOCH), _col(ts))


def half_hour_floor(ts) -> Column:
    """Floor an NTZ timestamp to the :00 or :30 that starts its half-hour.

    ``date_trunc`` would return a zoned timestamp, so the floor is taken on
    epoch minutes and added back to the epoch, which keeps the NTZ type.
    """
    m = F.floor(epoch_minutes(ts) / 30) * 30
    return F.timestamp_add("MINUTE", m, F.expr(EPOCH))


def day_of(ts) -> Column:
    """UTC calendar date of an NTZ timestamp."""
    return F.to_date(_col(ts))


def parse_feed_time(text) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text as naive UTC; anything else is null."""
    t = _col(text)
    return F.when(t.rlike(FEED_TIME_PATTERN), F.btrim(t, F.lit(" \t\r\n")).try_cast("timestamp_ntz"))


def to_market_time(utc_ts) -> Column:
    """UTC wall-clock to London wall-clock (both NTZ)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(MARKET_TZ), _col(utc_ts))


def market_to_utc(local_ts) -> Column:
    """London wall-clock to UTC; used where the local time is unambiguous."""
    return F.convert_timezone(F.lit(MARKET_TZ), F.lit("UTC"), _col(local_ts))


def settlement_period(utc_ts) -> Column:
    """Settlement period of a UTC time: half-hours counted from 1 at the
    London midnight that starts its local day (46, 48 or 50 in a day)."""
    local = to_market_time(utc_ts)
    midnight_utc = market_to_utc(F.to_timestamp_ntz(F.to_date(local)))
    return (F.floor(F.timestamp_diff("MINUTE", midnight_utc, _col(utc_ts)) / 30) + 1).cast("int")


def settlement_date(utc_ts) -> Column:
    """London calendar date on which a UTC time's settlement period falls."""
    return F.to_date(to_market_time(utc_ts))


def period_start(date: str, period: str):
    """UTC start of a settlement period, counted from local midnight."""
    return F.timestamp_add("MINUTE", (F.col(period) - 1) * 30, market_to_utc(F.col(date).cast("timestamp_ntz")))


def week_from_jan1(ts) -> Column:
    """Week number where week 1 contains 1 January and weeks start on Monday."""
    d = F.to_date(_col(ts))
    jan1 = F.make_date(F.year(d), F.lit(1), F.lit(1))
    return (F.floor((F.dayofyear(d) - 1 + F.weekday(jan1)) / 7) + 1).cast("int")
