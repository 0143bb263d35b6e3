"""Column expressions for the scheduling business rules.

Everything here returns a :class:`pyspark.sql.Column` built from Spark
built-ins, so the rules run inside whole-stage code generation on the
executors; no rule calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from slotwise import config as C
from slotwise.config import Config, DepartmentRules

# 12-hour clock text: hour with or without a leading zero, two-digit minutes,
# one space, AM or PM in any case.
START_TIME_PATTERN = r"^(\d{1,2}):(\d{2}) ([AaPp][Mm])$"


def start_minute(text: Column) -> Column:
    """Minutes after midnight of 12-hour text such as ``03:45 PM``; NULL when unparseable."""
    hour = F.regexp_extract(text, START_TIME_PATTERN, 1)
    minute = F.regexp_extract(text, START_TIME_PATTERN, 2)
    half = F.upper(F.regexp_extract(text, START_TIME_PATTERN, 3))
    h = hour.try_cast("int")
    m = minute.try_cast("int")
    valid = text.rlike(START_TIME_PATTERN) & h.between(1, 12) & m.between(0, 59)
    return F.when(valid, (h % 12) * 60 + m + F.when(half == "PM", 720).otherwise(0)).cast("int")


def time_24(minutes: Column) -> Column:
    """``HH:mm:ss`` text of a minute of the day, so text order is time order."""
    return F.when(
        minutes.isNotNull(),
        F.concat(
            F.lpad((minutes / 60).cast("int").cast("string"), 2, "0"),
            F.lit(":"),
            F.lpad((minutes % 60).cast("string"), 2, "0"),
            F.lit(":00"),
        ),
    )


def clean_department(name: Column, rules: DepartmentRules = DepartmentRules()) -> Column:
    """Site name of a raw department name by the ordered rules; unmatched names give NULL."""
    return (
        F.when(name.startswith(rules.org_prefix), F.replace(name, F.lit(rules.strip_text), F.lit("")))
        .when(name.contains(rules.covid_marker), F.lit(rules.covid_name))
        .when(name == rules.exact_name, F.lit(rules.exact_clean))
        .when(name.contains(rules.satellite_marker), F.lit(rules.satellite_name))
    )


def own_prefix(name: Column, prefixes: tuple[str, ...]) -> Column:
    """1 when the upper-cased raw name starts with one of the group's prefixes, else 0."""
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | F.coalesce(F.upper(name).startswith(p), F.lit(False))
    return cond.cast("int")


def time_to_cancel(date: Column, cancelled: Column) -> Column:
    """Calendar days from the cancellation date to the visit date."""
    return F.datediff(date, F.to_date(cancelled)).cast("int")


def outcome(
    date: Column,
    cancelled: Column,
    reason: Column,
    status: Column,
    cfg: Config = C.DEFAULT,
    default_label: str = C.OPEN_SLOT,
) -> Column:
    """Five-way outcome of a booking row; the first rule that holds wins, NULL tests fail."""
    t = time_to_cancel(date, cancelled)
    noshow_reason = F.upper(reason).isin(*cfg.noshow_reasons)
    return (
        F.when((t == 0) & reason.isNotNull(), F.lit(C.SAME_DAY_CANCELLATION))
        .when(t > 0, F.lit(C.CANCELLED_BEFORE))
        .when((t < 0) | noshow_reason, F.lit(C.NO_CALL_NO_SHOW))
        .when(status == C.CHARGE_ENTERED, F.lit(C.ATTENDED))
        .otherwise(F.lit(default_label))
    )


def noshow_label(status: Column, outcome_col: Column) -> Column:
    """1 for a cancelled slot classified as a no-show, else 0."""
    return F.when((status == C.CANCELLED) & (outcome_col == C.NO_CALL_NO_SHOW), 1).otherwise(0)


def unfilled_flag(status: Column, cfg: Config = C.DEFAULT) -> Column:
    """1 for statuses that leave a slot unused; only charge-entered counts as used."""
    return F.when(status.isin(*cfg.unfilled_statuses), 1).otherwise(0)


# ---- patient recoding -------------------------------------------------------

# CDC race codes and the level each maps to.
RACE_CODES = {
    "1002-5": "American Indian or Alaska Native",
    "2028-9": "Asian",
    "2054-5": "Black or African American",
    "2076-8": "Native Hawaiian or Other Pacific Islander",
    "2106-3": "White",
}


def language_level(language: Column) -> Column:
    return F.when(language == "English", F.lit("ENGLISH")).otherwise(F.lit("Other"))


def race_level(code: Column, race: Column) -> Column:
    expr = None
    for k, v in RACE_CODES.items():
        expr = (F.when if expr is None else expr.when)(code == k, F.lit(v))
    return expr.when((race == "Patient Declined") & code.isNull(), F.lit("Patient Declined")).otherwise(
        F.lit("Other")
    )


def ethnicity_level(ethnicity: Column, unknown_label: str = "Hispanic or Latin American") -> Column:
    """Unknown or NULL ethnicity falls to ``unknown_label``, Hispanic by default as in the model."""
    return (
        F.when(ethnicity == "Not Hispanic or Latino", F.lit("Non-Hispanic or Latin American"))
        .when(ethnicity == "Patient Declined", F.lit("Patient Declined"))
        .otherwise(F.lit(unknown_label))
    )


def marital_level(status: Column) -> Column:
    return (
        F.when(status.isin("DIVORCED", "SEPARATED", "SINGLE", "WIDOWED"), F.lit("Single"))
        .when(status.isin("MARRIED", "PARTNER"), F.lit("PARTNER"))
        .otherwise(F.lit("OTHER"))
    )


def sms_level(optin_date: Column) -> Column:
    return F.when(optin_date.isNotNull(), F.lit("Y")).otherwise(F.lit("N"))


# ---- bands ------------------------------------------------------------------


def age_years(visit: Column, dob: Column) -> Column:
    """Age as a difference of calendar years, not elapsed years."""
    return (F.year(visit) - F.year(dob)).cast("int")


def age_band(age: Column) -> Column:
    return (
        F.when(age <= 26, "<=26")
        .when(age <= 34, "27-34")
        .when(age <= 39, "35-39")
        .when(age <= 53, "40-53")
        .when(age <= 64, "54-64")
        .when(age <= 82, "65-82")
        .when(age > 82, ">82")
    )


def age_hinges(age: Column, knot: int = 75) -> tuple[Column, Column]:
    """Hinge terms below and above the knot; a NULL age gives (knot, 0)."""
    below = F.when(age < knot, age).otherwise(F.lit(knot)).cast("int")
    above = F.when(age >= knot, age - knot).otherwise(F.lit(0)).cast("int")
    return below, above


def lead_days(visit: Column, created: Column) -> Column:
    return F.datediff(visit, F.to_date(created)).cast("int")


def lead_band(days: Column) -> Column:
    return (
        F.when(days <= 3, "0-3")
        .when(days <= 130, "4-130")
        .when(days <= 649, "131-649")
        .when(days > 649, ">649")
    )


def history_band(count: Column) -> Column:
    return F.when(count == 0, "0").when(count == 1, "1").when(count == 2, "2").when(count > 2, ">2")


def history_level(count: Column) -> Column:
    """Coarser levels of a patient's no-shows: none, up to 4, up to 10, more."""
    return F.when(count == 0, "None").when(count <= 4, "Some").when(count <= 10, "Alot").when(count > 10, "Aton")


def five_year_band(age: Column, last: int = 105) -> Column:
    """Five-year bands closed above, from ``(0,5]`` to the one ending at ``last``; NULL outside them."""
    upper = (F.ceil(age / 5) * 5).cast("int")
    return F.when((age > 0) & (age <= last), F.format_string("(%d,%d]", upper - 5, upper))


def person_name(last: Column, first: Column) -> Column:
    """``Last, First``; NULL when either part is."""
    return F.concat(last, F.lit(", "), first)


def time_category(hour: Column) -> Column:
    """Ends of day against middle of day; the test is an AND, so every row is middle of day."""
    return F.when((hour <= 9) & (hour >= 14), "Ends of Day").otherwise("Middle of day")


def distance_band(miles: Column) -> Column:
    """Right-closed distance bands; 0 and values above 100 give NULL."""
    return (
        F.when((miles > 0) & (miles <= 1), "(0,1]")
        .when((miles > 1) & (miles <= 5), "(1,5]")
        .when((miles > 5) & (miles <= 20), "(5,20]")
        .when((miles > 20) & (miles <= 50), "(20,50]")
        .when((miles > 50) & (miles <= 100), "(50,100]")
    )


def zip_key(zip_text: Column) -> Column:
    """ZIP up to its first hyphen, the whole text without one; no trimming."""
    return F.substring_index(zip_text, "-", 1)


def zip5(zip_text: Column) -> Column:
    return F.substring(zip_text, 1, 5)


def slot_id(date: Column, name: Column, start_text: Column) -> Column:
    """Date, calendar name and start text run together; NULL when any part is NULL."""
    return F.concat(F.date_format(date, "yyyy-MM-dd"), name, start_text)
