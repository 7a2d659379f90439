"""Run parameters shared by every job.

No job reads the clock: the local "today" (``as_of``) is always a parameter, so a
run can be repeated and late-synced rows are picked up by simply re-running the
18-month window.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace
from decimal import Decimal
from zoneinfo import ZoneInfo

# Internal and test accounts that never appear in customer reports.
DEFAULT_EXCLUDED_NAMES = ("Internal Test Account", "Marketing Campaigns", "HR Month Promo")

# Substring (matched on the lower-cased email) that marks the vendor's own staff
# in the employer portal.
DEFAULT_STAFF_PATTERN = "staffdesk"

# The one customer whose fee change is spread by the number of contracts that moved.
DEFAULT_SPECIAL_COMPANY = "Grupo Horizonte Atacado S.A."

# Deduction rates applied to revenue: fixed fees (0.029 + 0.03 + 0.0065),
# session revenue (0.02 + 0.076 + 0.0165) and card transactions.
FIXED_DEDUCTION_RATE = Decimal("0.0655")
SESSION_DEDUCTION_RATE = Decimal("0.1125")
TRANSACTION_RATE = Decimal("0.0205")


@dataclass(frozen=True)
class ReportConfig:
    """Parameters of the monthly account report and of the jobs built from its parts."""

    as_of: dt.date = dt.date(2026, 12, 15)
    zone: str = "America/Sao_Paulo"
    months: int = 18
    limit: int = 500
    excluded_names: tuple[str, ...] = DEFAULT_EXCLUDED_NAMES
    staff_pattern: str = DEFAULT_STAFF_PATTERN
    special_company: str = DEFAULT_SPECIAL_COMPANY
    change_tolerance: Decimal = Decimal("0.1")
    fixed_deduction_rate: Decimal = FIXED_DEDUCTION_RATE
    session_deduction_rate: Decimal = SESSION_DEDUCTION_RATE
    transaction_rate: Decimal = TRANSACTION_RATE
    # Largest dimension (in rows, and in bytes of values) that is shipped whole to every
    # task instead of shuffled.
    broadcast_max_rows: int = 2_000_000
    broadcast_max_bytes: int = 256 * 1024 * 1024
    extra: dict = field(default_factory=dict)

    def with_(self, **kw) -> "ReportConfig":
        return replace(self, **kw)

    # ----- derived calendar values, all computed on the driver from parameters -----

    @property
    def window_start(self) -> dt.date:
        """First day of the reporting window: the month ``months - 1`` before as_of's month."""
        m = self.as_of.year * 12 + (self.as_of.month - 1) - (self.months - 1)
        return dt.date(m // 12, m % 12 + 1, 1)

    @property
    def window_end(self) -> dt.date:
        """Last day of as_of's month (inclusive end of the window)."""
        m = self.as_of.year * 12 + self.as_of.month  # first of next month, 0-based month
        return dt.date(m // 12, m % 12 + 1, 1) - dt.timedelta(days=1)

    def local_midnight_utc(self, day: dt.date) -> dt.datetime:
        """The UTC instant at which ``day`` starts in the report's zone."""
        local = dt.datetime(day.year, day.month, day.day, tzinfo=ZoneInfo(self.zone))
        return local.astimezone(dt.timezone.utc)

    @property
    def today_start_utc(self) -> dt.datetime:
        """Start of the local ``as_of`` day as a UTC instant: paid sessions happen before it."""
        return self.local_midnight_utc(self.as_of)

    @property
    def window_start_utc(self) -> dt.datetime:
        return self.local_midnight_utc(self.window_start)

    @property
    def window_end_utc(self) -> dt.datetime:
        """Exclusive UTC bound: the local start of the day after the window."""
        return self.local_midnight_utc(self.window_end + dt.timedelta(days=1))
