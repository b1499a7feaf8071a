"""Run times and the local day they fall on, independent of machine and session time zones."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Brasília time, which decides the day of an extract.
LOCAL_OFFSET = timedelta(hours=-3)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MICROSECOND = timedelta(microseconds=1)
_SECONDS_PER_DAY = 86_400


def as_utc(moment: datetime) -> datetime:
    """The moment in UTC. One without a time zone is taken to be in UTC already."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def from_micros(micros: int) -> datetime:
    return _EPOCH + micros * _MICROSECOND


def timestamp_literal(moment: datetime) -> Column:
    """The moment as a timestamp literal."""
    return F.timestamp_micros(F.lit((as_utc(moment) - _EPOCH) // _MICROSECOND))


def local_day(moment: datetime) -> date:
    return (as_utc(moment) + LOCAL_OFFSET).date()


def local_day_of(timestamp: str) -> Column:
    """`local_day` for a timestamp column."""
    return _epoch_seconds_to_date(
        F.unix_seconds(timestamp) + int(LOCAL_OFFSET.total_seconds())
    )


def utc_day_of(timestamp: str) -> Column:
    return _epoch_seconds_to_date(F.unix_seconds(timestamp))


def _epoch_seconds_to_date(seconds: Column) -> Column:
    return F.date_from_unix_date(F.floor(seconds / _SECONDS_PER_DAY).cast("int"))


def utc_midnight(day: Column) -> Column:
    """The instant at which a date begins in UTC."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * _SECONDS_PER_DAY)


def in_utc_year(timestamp: str, year: int) -> Column:
    """Stated as a range of instants, which a scan can use to skip files."""
    first, last = (end.replace(year=year) for end in (datetime.min, datetime.max))
    return F.col(timestamp).between(timestamp_literal(first), timestamp_literal(last))
