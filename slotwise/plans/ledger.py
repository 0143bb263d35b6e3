"""Billing jobs: office-visit codes per claim and the visit ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from slotwise import config as C
from slotwise.config import Config
from slotwise.operators import extract as X
from slotwise.operators import ledger as LG
from slotwise.sources import sinks
from slotwise.sources.tables import load_billing, load_scheduling, read_table


# DuckDB statement of the distinct office-visit codes per claim, over views named
# ``claimtransaction`` and ``procedurecode``; the tests compare visit_procedure_codes with it.
VISIT_PROCEDURE_CODES_SQL = """
SELECT DISTINCT t.claimid, t.procedurecode, p.procedurecodedescription, p.procedurecodegroup
FROM claimtransaction t
JOIN procedurecode p ON t.procedurecode = p.procedurecode
WHERE t.claimid IS NOT NULL
  AND starts_with(upper(p.procedurecodedescription), 'OFFICE/OUT')
"""

# DuckDB statement of the gaps between completed visits and billing on 2022-07-01, over views named
# ``appointment`` and ``claimtransaction``; the tests compare visit_billing_reconciliation with it.
VISIT_BILLING_RECONCILIATION_SQL = """
WITH visits AS (
    SELECT DISTINCT appointmentid, claimid, appointmentdate
    FROM appointment
    WHERE appointmentstatus = '4 - Charge Entered'
), charges AS (
    SELECT claimid, sum(amount) AS charged, min(postdate) AS posted
    FROM claimtransaction
    WHERE transactiontype = 'CHARGE' AND claimid IS NOT NULL
    GROUP BY claimid
)
SELECT CASE WHEN claimid IS NULL THEN 'no claim' ELSE 'not charged' END AS issue,
       appointmentid, claimid, appointmentdate,
       CAST(DATE '2022-07-01' - appointmentdate AS INTEGER) AS days_open,
       CAST(NULL AS DOUBLE) AS charged
FROM visits
WHERE claimid IS NULL OR claimid NOT IN (SELECT claimid FROM charges)
UNION ALL
SELECT 'no visit', NULL, claimid, NULL, CAST(DATE '2022-07-01' - posted AS INTEGER), charged
FROM charges
WHERE claimid NOT IN (SELECT claimid FROM appointment WHERE claimid IS NOT NULL)
"""


def visit_procedure_codes(spark: SparkSession, source: str) -> DataFrame:
    """Distinct office-visit billing codes of each claim."""
    billing = load_billing(spark, source)
    return LG.visit_procedure_codes(billing.claimtransaction, billing.procedurecode)


def visit_ledger(
    spark: SparkSession,
    source: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    calendar: str | None = None,
    status_prefix: str | None = None,
    cfg: Config = C.DEFAULT,
    output: str | None = None,
) -> DataFrame:
    """Completed visits plus one resolved row per other slot, with outcome and billing codes; written as a table."""
    tables = load_scheduling(spark, source)
    billing = load_billing(spark, source)
    codes = LG.visit_procedure_codes(billing.claimtransaction, billing.procedurecode)
    rows = X.ledger_rows(tables, cfg)
    ledger = LG.visit_ledger(rows, codes, cfg, start, end, calendar, status_prefix)
    output = output or sinks.work_path(spark, "visit_ledger")
    sinks.write_table(ledger, output)
    return spark.read.parquet(output)


def visit_billing_reconciliation(spark: SparkSession, source: str, cfg: Config = C.DEFAULT) -> DataFrame:
    """Visits never charged and charged claims without an appointment, with the days they have been open."""
    appointments = read_table(spark, source, "appointment")
    return LG.billing_gaps(appointments, read_table(spark, source, "claimtransaction"), cfg.as_of)
