"""Date and event-time expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BATCH_SECONDS = 10
_MICROS_PER_SECOND = 1_000_000
_DATE_WITH_OPTIONAL_TIME = r"\A\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"


def extract_year(date_text: Column | str) -> Column:
    """Extract a leading four-digit year followed by a hyphen, space or end of string, else null."""
    return F.regexp_extract(date_text, r"\A([0-9]{4})(?:[ -]|\z)", 1).try_cast("int")


def parse_utc(text: Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` or ``YYYY-MM-DD`` as a UTC timestamp, or null if invalid."""
    utc_text = F.concat(F.rpad(text, 19, " 00:00:00"), F.lit("Z"))
    is_well_formed = text.rlike(_DATE_WITH_OPTIONAL_TIME) & ~text.startswith("0000")
    return F.when(is_well_formed, utc_text.try_cast("timestamp"))


def format_utc(ts: Column | str) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS`` in UTC."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    since_epoch = F.unix_seconds(ts) * F.expr("INTERVAL 1 SECOND")
    return (epoch + since_epoch).cast("string")


def batch_end(ts: Column | str, seconds: int = BATCH_SECONDS) -> Column:
    """Return the exclusive end of the epoch-aligned tumbling window that contains ``ts``."""
    micros = F.unix_micros(ts)
    window_micros = seconds * _MICROS_PER_SECOND
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(window_micros)) + window_micros
    )
