"""Compare jobs with their DuckDB statements over the same Parquet tables."""

import os

import duckdb
import pandas as pd
import pytest

from slotwise.plans import geo, ledger, slots

CASES = [
    (slots.slot_outcome, slots.SLOT_OUTCOME_SQL, ["appointmentid"]),
    (ledger.visit_procedure_codes, ledger.VISIT_PROCEDURE_CODES_SQL, ["claimid", "procedurecode"]),
    (ledger.visit_billing_reconciliation, ledger.VISIT_BILLING_RECONCILIATION_SQL, ["appointmentid", "claimid"]),
    (geo.patient_geocode, geo.PATIENT_GEOCODE_SQL, ["patientid"]),
    (slots.department_name_clean, slots.DEPARTMENT_NAME_CLEAN_SQL, ["departmentid"]),
]


def duck(source, sql):
    con = duckdb.connect()
    for name in ["appointment", "claimtransaction", "procedurecode", "patient", "zip_centroid", "department"]:
        path = os.path.join(source, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df(date_as_object=True)


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=["slot_outcome", "visit_procedure_codes", "visit_billing_reconciliation", "patient_geocode", "department_name_clean"])
def test_job_matches_sql(spark, request, folder, job, sql, key):
    source = request.getfixturevalue(folder)
    got = job(spark, source).toPandas()
    want = duck(source, sql)
    assert list(got.columns) == list(want.columns)
    got = got.sort_values(key).reset_index(drop=True)
    want = want.sort_values(key).reset_index(drop=True)
    for c in got.columns:
        if pd.api.types.is_float_dtype(want[c]) or pd.api.types.is_float_dtype(got[c]):
            pd.testing.assert_series_equal(got[c].astype(float), want[c].astype(float), check_names=False)
        else:
            assert got[c].astype(object).where(got[c].notna(), None).tolist() == \
                want[c].astype(object).where(want[c].notna(), None).tolist(), c
