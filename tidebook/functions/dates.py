"""Date arithmetic for weekly calendars, independent of the session time zone. Monday is weekday 0."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    date_add,
    date_from_unix_date,
    date_sub,
    lit,
    pmod,
    sequence,
    transform,
    unix_date,
    when,
)

WEDNESDAY = 2


def on_or_after(day: Column, weekday: Column | int = WEDNESDAY) -> Column:
    """Return the first date on or after ``day`` that falls on the given weekday."""
    return date_add(day, pmod(lit(weekday) - F.weekday(day), lit(7)))


def week_start(day: Column) -> Column:
    """Return the Monday on or before ``day``."""
    return date_sub(day, F.weekday(day))


def weekly_dates(
    start: Column, end: Column, weekday: Column | int = WEDNESDAY
) -> Column:
    """Return all dates on the given weekday from start to end inclusive, or null if there are none."""
    first_date = on_or_after(start, weekday)
    epoch_days = sequence(unix_date(first_date), unix_date(end), lit(7))
    return when(first_date <= end, transform(epoch_days, date_from_unix_date))


def weekday_or_default(weekday: Column) -> Column:
    """Return the configured weekday, defaulting to Wednesday if it is null or out of range."""
    return when(weekday.between(0, 6), weekday).otherwise(WEDNESDAY).cast("int")


def years_before(day: Column, years: Column | int) -> Column:
    """Subtract calendar years from a date; 29 February becomes the 28th in non-leap years."""
    return add_months(day, lit(years) * -12)
