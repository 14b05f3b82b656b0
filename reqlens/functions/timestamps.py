"""Time expressions that do not depend on the session time zone.

Request times are ISO-8601 text in UTC: ``yyyy-MM-ddTHH:mm:ss``, optionally
with 1 to 6 fraction digits and optionally with a trailing ``Z``. Parsing
appends an explicit ``Z`` and reads it as a zone offset, so the instant is
UTC whatever ``spark.sql.session.timeZone`` says. Hours, days and hour windows
are derived from epoch microseconds for the same reason.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted shape of a request time.
ISO_UTC_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?$"
# The datetime pattern applied after a trailing Z has been made explicit.
_ISO_WITH_ZONE = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]X"

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_utc(text) -> Column:
    """ISO-8601 text to a UTC timestamp; null for null, malformed or impossible times."""
    text = _col(text)
    zoned = F.concat(F.regexp_replace(text, "Z$", ""), F.lit("Z"))
    return F.when(
        text.rlike(ISO_UTC_PATTERN), F.try_to_timestamp(zoned, F.lit(_ISO_WITH_ZONE))
    )


def utc_hour(ts) -> Column:
    """Hour of day, 0 to 23, of a timestamp in UTC."""
    micros = F.unix_micros(_col(ts))
    return F.floor(F.pmod(micros, F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def hour_start(ts) -> Column:
    """Start of the UTC hour that holds a timestamp."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp."""
    micros = F.unix_micros(_col(ts))
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_wall_clock(ts) -> Column:
    """The UTC wall-clock time of a timestamp, as a zone-free timestamp.

    It is counted from the epoch, so an hour that a session's zone repeats at
    the end of daylight-saving time stays two hours.
    """
    seconds = F.unix_micros(_col(ts)).cast("decimal(20,0)") / F.lit(1_000_000).cast("decimal(7,0)")
    since = F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + since


def batch_name(ts) -> Column:
    """Minute-resolution batch name ``yyyy-MM-dd-HH-mm`` of a time, in UTC."""
    return F.date_format(utc_wall_clock(ts), "yyyy-MM-dd-HH-mm")


def iso_text(ts) -> Column:
    """A timestamp as ISO-8601 UTC text with microseconds, ``yyyy-MM-ddTHH:mm:ss.SSSSSS``."""
    return F.date_format(utc_wall_clock(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
