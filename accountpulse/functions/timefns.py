"""Calendar helpers as Spark column expressions.

Instants are stored in UTC; business days are taken in the report's zone.
Window filters are written against the raw instant with bounds computed on the
driver, so Parquet can skip row groups (a filter on a zone-converted value
cannot be pushed to the scan).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import ReportConfig


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_date(ts, zone: str) -> Column:
    """Calendar date of an instant in ``zone``, whatever the session time zone."""
    wall = F.convert_timezone(F.current_timezone(), F.lit(zone), col(ts).cast("timestamp_ntz"))
    return F.to_date(wall)


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC."""
    return F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), col(ts).cast("timestamp_ntz")))


def month_label(d) -> Column:
    """``yyyy-MM`` of a date."""
    return F.date_format(col(d), "yyyy-MM")


def month_start(d) -> Column:
    return F.trunc(col(d), "month")


def instant_in_window(ts, cfg: ReportConfig) -> Column:
    """The instant falls on a local date of the reporting window (pushable bounds)."""
    return (col(ts) >= F.lit(cfg.window_start_utc)) & (col(ts) < F.lit(cfg.window_end_utc))


def date_in_window(d, cfg: ReportConfig) -> Column:
    return (col(d) >= F.lit(cfg.window_start)) & (col(d) <= F.lit(cfg.window_end))


def before_local_today(ts, cfg: ReportConfig) -> Column:
    """The instant precedes local midnight of ``as_of``."""
    return col(ts) < F.lit(cfg.today_start_utc)


def window_months(cfg: ReportConfig) -> list[dt.date]:
    """First days of the months of the reporting window, oldest first."""
    out, y, m = [], cfg.window_start.year, cfg.window_start.month
    for _ in range(cfg.months):
        out.append(dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out
