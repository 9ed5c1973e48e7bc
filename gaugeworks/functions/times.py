"""Date and timestamp functions. All results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeworks.functions import ColumnOrName, as_column

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ISO_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(?:Z|[+-][0-9]{{2}}:[0-9]{{2}})\z"


def iso_to_epoch(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 timestamp to epoch seconds; null unless it is valid and has seconds and an offset or ``Z``."""
    text = as_column(text)
    return F.when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), F.unix_seconds(text.try_cast("timestamp"))
    )


def week_start(text: ColumnOrName) -> Column:
    """Return the Monday on or before a ``yyyy-MM-dd`` date, formatted as ``yyyy-MM-dd 00:00:00``.

    Ignores anything after the first space and returns null for invalid dates.
    """
    parsed_date = F.regexp_extract(text, rf"\A({_DATE_PATTERN})(?: |\z)", 1).try_cast(
        "date"
    )
    return F.concat(
        F.date_sub(parsed_date, F.weekday(parsed_date)).cast("string"),
        F.lit(" 00:00:00"),
    )


def interval_start(timestamp: ColumnOrName, seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``seconds`` since the epoch."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * 1_000_000)))
