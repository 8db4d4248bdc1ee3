"""Date and timestamp expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MONTH_DAY_YEAR = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"


def month_day_year(text: Column | str) -> Column:
    """Parse an ``M/d/yyyy`` date, returning null for other formats and invalid dates."""
    month_day = F.replace(F.substring_index(text, "/", 2), F.lit("/"), F.lit("-"))
    year_month_day = F.concat_ws("-", F.substring_index(text, "/", -1), month_day)
    return F.when(
        F.rlike(text, F.lit(_MONTH_DAY_YEAR)), year_month_day.try_cast("date")
    )


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before the given date."""
    return F.date_sub(date, F.weekday(date))


def timestamp_ntz_literal(text: str) -> Column:
    """Create a ``TIMESTAMP_NTZ`` literal, e.g. ``timestamp_ntz_literal("2024-01-01")``."""
    return F.lit(text).cast("timestamp_ntz")
