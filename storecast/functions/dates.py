"""Date parsing and calendar parts of the weekly sales series."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first sales dates; day and month may lack zero padding (5-2-2021).
DAY_FIRST = "d-M-yyyy"
# Dates sent by bulk uploads.
ISO_DATE = "yyyy-MM-dd"


def parse_date_strict(text: Column, patterns: tuple[str, ...] = (DAY_FIRST,)) -> Column:
    """Parse ``text`` with the first matching pattern; unparseable text fails the job.

    Null text gives a null date.  Anything else that is not a valid calendar
    date in one of the patterns (``31-02-2021``) raises instead of turning
    into null, so bad exports never slip silently into the features.
    """
    parsed = F.coalesce(*[F.try_to_date(text, p) for p in patterns]) if len(patterns) > 1 \
        else F.try_to_date(text, patterns[0])
    return (F.when(text.isNotNull() & parsed.isNull(),
                   F.raise_error(F.concat(F.lit("unparseable sales date: "), text)).cast("date"))
            .otherwise(parsed))


def calendar_parts(date: Column) -> dict[str, Column]:
    """Weekday (Monday 0), month, quarter, ISO week and calendar year."""
    return {
        "day_of_week": F.weekday(date),
        "month": F.month(date),
        "quarter": F.quarter(date),
        "week_of_year": F.weekofyear(date),
        "year": F.year(date),
    }
