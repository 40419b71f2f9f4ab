"""Date and calendar column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def year_month(date_col: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(date_col, "yyyy-MM")


def month_label(
    year: Column | str, month: Column | str, months_later: int = 0
) -> Column:
    """Return the ``yyyy-MM`` label for a year and month, offset by ``months_later``."""
    return year_month(F.add_months(F.make_date(year, month, F.lit(1)), months_later))


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month, a cheaper grouping key than the ``yyyy-MM`` label."""
    return F.trunc(date_col, "month")


def ship_speed_bucket(ship_days: Column) -> Column:
    """Bucket a shipping time in days. Negative values (shipped before ordered) fall into the fastest bucket."""
    return (
        F.when(ship_days <= 2, "0-2 days")
        .when(ship_days <= 5, "3-5 days")
        .when(ship_days > 5, "6+ days")
        .otherwise("Unknown")
    )


def calendar_attributes(date_col: Column) -> dict[str, Column]:
    """Return the calendar dimension attributes of a date, keyed by column name. Uses ISO weeks and English names."""
    return {
        "year": F.year(date_col),
        "quarter": F.quarter(date_col),
        "quarter_label": F.date_format(date_col, "QQQ"),
        "month": F.month(date_col),
        "month_name": F.date_format(date_col, "MMMM"),
        "year_month": year_month(date_col),
        "week_of_year": F.weekofyear(date_col),
        "day_of_month": F.dayofmonth(date_col),
        "weekday_name": F.dayname(date_col),
        "is_weekday": (F.weekday(date_col) < 5).cast("int"),
    }
