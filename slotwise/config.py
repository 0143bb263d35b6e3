"""Business constants of the scheduling model, held in one frozen object.

Every job takes a :class:`Config`; nothing reads the wall clock.  The defaults
describe the clinic group whose extract the jobs were written for; another
site overrides the name rules and prefixes.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

# Appointment status codes as they appear in the scheduling system.
OPEN = "o - Open Slot"
FILLED = "f - Filled"
CHECKED_IN = "2 - Checked In"
CHECKED_OUT = "3 - Checked Out"
CHARGE_ENTERED = "4 - Charge Entered"
CANCELLED = "x - Cancelled"

# Outcome labels of a booking row, in rule order.
SAME_DAY_CANCELLATION = "Same Day Cancellation"
CANCELLED_BEFORE = "Cancelled Before Scheduled Appointment"
NO_CALL_NO_SHOW = "No Call, No Show"
ATTENDED = "Attended"
OPEN_SLOT = "Open Slot"
UNFILLED_SLOT = "Unfilled Slot"


@dataclass(frozen=True)
class DepartmentRules:
    """Ordered, case-sensitive rules that turn a raw department name into a site name."""

    # A name starting with this text has every ``strip_text`` removed.
    org_prefix: str = "Halvern Med "
    strip_text: str = "Halvern Med - "
    # Names containing this text map to one COVID clinic.
    covid_marker: str = "COVID"
    covid_name: str = "Halvern Med COVID Clinic - Central"
    # One site whose raw name has no separator.
    exact_name: str = "Halvern Med-Millbrook"
    exact_clean: str = "Millbrook"
    # Names containing this text map to one satellite site.
    satellite_marker: str = "SATELLITE"
    satellite_name: str = "Halvern Med Satellite-Downtown"


@dataclass(frozen=True)
class Config:
    """Parameters shared by the extract, report, model and calibration jobs."""

    as_of: dt.date = dt.date(2022, 7, 1)
    # Upper-cased raw department names starting with one of these belong to the group.
    own_prefixes: tuple[str, ...] = ("HALVERN MED", "HMP")
    department_rules: DepartmentRules = field(default_factory=DepartmentRules)
    # Clean department names left out of the modelling extract.
    excluded_departments: tuple[str, ...] = ("Brook GI & IM", "Virtual Care")
    # Business hours as minutes after midnight, [open, close).
    day_open_minute: int = 7 * 60
    day_close_minute: int = 17 * 60
    # Half-day boundary: slots before 14:00 are morning slots.
    half_day_minute: int = 14 * 60
    # Upper-cased cancel reasons that mark a no-show.
    noshow_reasons: tuple[str, ...] = ("PATIENT NO SHOW", "NO SHOW NO CALL")
    model_specialty: str = "Internal Medicine"
    # Years of history kept before the as-of year.
    history_years: int = 3
    ledger_years: int = 2
    # Billing grace: visits within this many days of as_of may still be checked in or out.
    billing_grace_days: int = 14
    grace_statuses: tuple[str, ...] = (CHARGE_ENTERED, CHECKED_OUT, "3 - Checked In")
    # Statuses counted as an unused slot in the unfilled-rate reports.
    unfilled_statuses: tuple[str, ...] = (OPEN, CANCELLED, CHECKED_OUT, CHECKED_IN, FILLED)

    @property
    def as_of_year(self) -> int:
        return self.as_of.year

    def history_start(self, years: int | None = None) -> dt.date:
        """First day of the oldest calendar year kept by the extracts."""
        return dt.date(self.as_of_year - (self.history_years if years is None else years), 1, 1)

    def with_as_of(self, as_of: dt.date) -> "Config":
        return replace(self, as_of=as_of)


DEFAULT = Config()
