"""UTC time expressions. They use epoch arithmetic, so results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from transitpulse.functions.text import ColumnOrName, as_column

MINUTE_S = 60
QUARTER_HOUR_S = 900
HOUR_S = 3_600
DAY_S = 86_400
MICROS_PER_SECOND = 1_000_000

_ISO_INSTANT = (
    r"^(?!0000)\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"
)


def period_number(time: ColumnOrName, period_s: int) -> Column:
    """Return the number of whole periods between the epoch and `time`."""
    return F.floor(F.unix_seconds(time) / period_s)


def period_start(time: ColumnOrName, period_s: int) -> Column:
    return F.timestamp_seconds(period_number(time, period_s) * period_s)


def start_of_hour(time: ColumnOrName) -> Column:
    return period_start(time, HOUR_S)


def utc_date(time: ColumnOrName) -> Column:
    return F.date_from_unix_date(period_number(time, DAY_S).cast("int"))


def hour_of_day(time: ColumnOrName) -> Column:
    return F.pmod(period_number(time, HOUR_S), F.lit(24)).cast("int")


def utc_dt(time: ColumnOrName) -> Column:
    """Format the UTC date as yyyy-MM-dd."""
    return utc_date(time).cast("string")


def utc_hr(time: ColumnOrName) -> Column:
    """Format the UTC hour as two digits."""
    return _two_digits(hour_of_day(time))


def dt_and_hr(time: ColumnOrName) -> list[Column]:
    """Return the `dt` and `hr` columns used to key and partition hourly tables."""
    return [utc_dt(time).alias("dt"), utc_hr(time).alias("hr")]


def hour_from_parts(dt: ColumnOrName, hour: ColumnOrName) -> Column:
    """Build a timestamp from a yyyy-MM-dd date and an hour; null unless the date is valid and the hour is 0 to 23."""
    epoch_day = F.unix_date(as_column(dt).try_cast("date")).cast("long")
    hour_number = as_column(hour).try_cast("int")
    is_valid = hour_number.between(0, 23) & ~as_column(dt).startswith("0000")
    return F.when(
        is_valid, F.timestamp_seconds(epoch_day * DAY_S + hour_number * HOUR_S)
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return `end` minus `start` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp ending in Z or an offset; null for any other input."""
    return F.regexp_extract(text, _ISO_INSTANT, 0).try_cast("timestamp_ltz")


def iso_instant(time: ColumnOrName) -> Column:
    """Format `time` as yyyy-MM-ddTHH:mm:ss.ffffff+00:00, omitting the fraction if it is zero."""
    micros = F.pmod(F.unix_micros(time), F.lit(MICROS_PER_SECOND))
    fraction = F.when(micros > 0, F.format_string(".%06d", micros)).otherwise("")
    return F.concat(
        utc_dt(time), F.lit("T"), _time_of_day(time, ":"), fraction, F.lit("+00:00")
    )


def file_stamp(time: ColumnOrName) -> Column:
    """Format `time` as yyyyMMddTHHmmssZ for use in landed file names."""
    return F.concat(
        F.translate(utc_dt(time), "-", ""),
        F.lit("T"),
        _time_of_day(time, ""),
        F.lit("Z"),
    )


def _time_of_day(time: ColumnOrName, separator: str) -> Column:
    minute = F.pmod(period_number(time, MINUTE_S), F.lit(60))
    second = F.pmod(F.unix_seconds(time), F.lit(60))
    return F.concat_ws(
        separator, utc_hr(time), _two_digits(minute), _two_digits(second)
    )


def _two_digits(number: Column) -> Column:
    return F.lpad(number.cast("string"), 2, "0")
