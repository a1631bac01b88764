"""Calendar fields and the two season systems.

Meteorological seasons go by whole months and are title-cased; astronomical
seasons go by fixed month-day boundaries and are lower-cased. They answer
different questions and are kept apart on purpose. The season-year label uses
the calendar year, so 'Winter 2024' holds both ends of 2024.

All fields are derived in the session time zone, which jobs pin to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display order of months.
MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

# Display order of meteorological seasons.
SEASONS = ("Fall", "Winter", "Spring", "Summer")

# Astronomical seasons in label order within a calendar year.
ASTRONOMICAL_SEASONS = ("winter", "spring", "summer", "fall")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_name(ts: Column | str) -> Column:
    """English full month name ('January' to 'December'); NULL for NULL."""
    return F.date_format(_col(ts), "MMMM")


def calendar_fields(ts: Column | str) -> dict[str, Column]:
    """Date, date text, year, month name, year-month and month-day of a timestamp."""
    ts = _col(ts)
    return {
        "observed_date": F.to_date(ts),
        "observation_date": F.date_format(ts, "yyyy-MM-dd"),
        "year": F.year(ts),
        "month_name": month_name(ts),
        "year_month": F.date_format(ts, "yyyy-MM"),
        "month_day": F.date_format(ts, "MM-dd"),
    }


def meteorological_season(ts: Column | str) -> Column:
    """'Winter' for December-February, 'Spring' March-May, 'Summer' June-August, 'Fall' September-November."""
    m = F.month(_col(ts))
    return (
        F.when(m.isin(12, 1, 2), F.lit("Winter"))
        .when(m.isin(3, 4, 5), F.lit("Spring"))
        .when(m.isin(6, 7, 8), F.lit("Summer"))
        .when(m.isin(9, 10, 11), F.lit("Fall"))
    )


def ordinal(value: Column | str, order: tuple[str, ...]) -> Column:
    """1-based position of ``value`` in ``order``; NULL when absent or NULL."""
    pos = F.array_position(F.array(*[F.lit(v) for v in order]), _col(value)).cast("int")
    return F.when(pos > 0, pos)


def astronomical_season(day: Column | str, unknown: str | None = "unknown") -> Column:
    """Season of a date by fixed boundaries.

    spring from 03-20, summer from 06-21, fall from 09-22, winter from 12-21
    and before 03-20. A NULL date gives ``unknown``.
    """
    md = F.date_format(_col(day), "MM-dd")
    label = (
        F.when(md.isNull(), F.lit(unknown))
        .when((md >= "03-20") & (md < "06-21"), F.lit("spring"))
        .when((md >= "06-21") & (md < "09-22"), F.lit("summer"))
        .when((md >= "09-22") & (md < "12-21"), F.lit("fall"))
        .otherwise(F.lit("winter"))
    )
    return label


def season_year_label(day: Column | str) -> Column:
    """Capitalised astronomical season, a space and the calendar year, e.g. 'Winter 2024'."""
    day = _col(day)
    return F.when(
        day.isNotNull(),
        F.concat(F.initcap(astronomical_season(day)), F.lit(" "), F.year(day).cast("string")),
    )


def days_in_year(year: Column | str) -> Column:
    """366 in leap years, else 365."""
    y = _col(year)
    return F.datediff(F.make_date(y + 1, F.lit(1), F.lit(1)), F.make_date(y, F.lit(1), F.lit(1)))
