"""Date expressions for reporting periods, lags and calendar arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Days a quarterly report is assumed to take to be published.
REPORTING_LAG_DAYS = 45

ISO_WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday",
                     "Saturday", "Sunday")


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def period_end(year: str | Column, month: str | Column) -> Column:
    """Last day of the reporting period (year, month)."""
    return F.last_day(F.make_date(_c(year), _c(month), F.lit(1)))


def quarter_index(year: str | Column, month: str | Column) -> Column:
    """Consecutive integer per calendar quarter: quarters one apart differ by one."""
    return _c(year) * 4 + F.floor((_c(month) - 1) / 3).cast("int")


def quarter_end(date: str | Column) -> Column:
    """Last day of the calendar quarter containing ``date``."""
    return F.date_sub(F.add_months(F.trunc(_c(date), "quarter"), 3), 1)


def effective_quarter_end(date: str | Column, lag_days: int = REPORTING_LAG_DAYS) -> Column:
    """Last calendar-quarter end strictly before ``date - lag_days``.

    With the 45-day lag, 2025-05-15 maps to 2024-12-31 and 2025-05-16 to 2025-03-31.
    """
    return F.date_sub(F.trunc(F.date_sub(_c(date), lag_days), "quarter"), 1)


def in_year(date: str | Column, year: int) -> Column:
    """``date`` falls in calendar ``year``, as a range on the column itself.

    A range (unlike ``year(date) = y``) is pushed into parquet scans and can
    skip row groups and partitions.
    """
    import datetime as dt
    return _c(date).between(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31)))


def iso_weekday(date: str | Column) -> Column:
    """1 for Monday through 7 for Sunday."""
    return F.weekday(_c(date)) + 1


def weekday_name(iso_day: str | Column) -> Column:
    """English weekday name of an ISO weekday number."""
    names = F.array(*[F.lit(n) for n in ISO_WEEKDAY_NAMES])
    return F.element_at(names, _c(iso_day))


def strict_date(text: str | Column, layout: str, shape: str) -> Column:
    """Parse ``text`` with ``layout`` only when it has exactly the digit ``shape`` regex."""
    t = _c(text)
    return F.when(t.rlike(shape), F.try_to_date(t, layout))


# Layouts accepted for day text, tried in order: (name, pattern, exact shape).
DAY_LAYOUTS = (
    ("dd-MM-yyyy", "dd-MM-yyyy", r"^\d{2}-\d{2}-\d{4}$"),
    ("yyyy-MM-dd", "yyyy-MM-dd", r"^\d{4}-\d{2}-\d{2}$"),
    ("yyyy/MM/dd", "yyyy/MM/dd", r"^\d{4}/\d{2}/\d{2}$"),
)


def parse_day_layouts(text: str | Column, layouts=DAY_LAYOUTS) -> tuple[Column, Column]:
    """(date, layout name) using the first layout that gives a real calendar date."""
    t = _c(text)
    parsed = [(name, strict_date(t, pattern, shape)) for name, pattern, shape in layouts]
    date = F.coalesce(*[p for _, p in parsed])
    layout = F.lit("none")
    for name, p in reversed(parsed):
        layout = F.when(p.isNotNull(), F.lit(name)).otherwise(layout)
    return date, layout


def _months_forward(s: Column, e: Column) -> Column:
    raw = (F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))
    # Day on which the month completes in the end month: the start's day of the
    # month, or the end month's last day when that month is shorter.
    due = F.least(F.dayofmonth(s), F.dayofmonth(F.last_day(e)))
    return F.when(F.dayofmonth(e) >= due, raw).otherwise(raw - 1)


def whole_months_between(start: str | Column, end: str | Column) -> Column:
    """Whole calendar months from ``start`` to ``end``; negative when ``end`` is earlier.

    A month completes on the same day of the month, or on the last day of a
    shorter month.
    """
    s, e = _c(start), _c(end)
    return F.when(e >= s, _months_forward(s, e)).otherwise(-_months_forward(e, s))
