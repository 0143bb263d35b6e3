"""Declared schemas of the scheduling, billing and geography inputs.

Every loader reads with these schemas and checks the stored files against them,
so a renamed or retyped column fails at load time instead of deep in a plan.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, S, D, I, DB = T.LongType(), T.StringType(), T.DateType(), T.IntegerType(), T.DoubleType()
TS = T.TimestampNTZType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


APPOINTMENT = _schema(
    ("appointmentid", L),
    ("parentappointmentid", L),
    ("appointmenttypeid", L),
    ("departmentid", L),
    ("schedulingproviderid", L),
    ("patientid", L),
    ("claimid", L),
    ("appointmentdate", D),
    ("appointmentstarttime", S),
    ("appointmentstatus", S),
    ("appointmentcreateddatetime", TS),
    ("appointmentscheduleddatetime", TS),
    ("appointmentcancelleddatetime", TS),
    ("appointmentcancelreason", S),
    ("frozenyn", S),
    ("appointmentfrozenreason", S),
)

APPOINTMENT_TYPE = _schema(
    ("appointmenttypeid", L),
    ("appointmenttypename", S),
    ("appointmenttypeclass", S),
    ("duration", I),
)

DEPARTMENT = _schema(
    ("departmentid", L),
    ("departmentname", S),
    ("longitude", DB),
    ("latitude", DB),
)

PROVIDER = _schema(
    ("providerid", L),
    ("schedulingname", S),
    ("providerfirstname", S),
    ("providerlastname", S),
    ("specialty", S),
    ("providertypecategory", S),
    ("providertype", S),
    ("entitytype", S),
)

PATIENT = _schema(
    ("patientid", L),
    ("enterpriseid", L),
    ("dob", D),
    ("smsoptindate", D),
    ("sex", S),
    ("zip", S),
    ("language", S),
    ("ethnicity", S),
    ("cdcethnicitycode", S),
    ("cdcracecode", S),
    ("race", S),
    ("maritalstatus", S),
    ("patientstatus", S),
    ("testpatientyn", S),
    ("donotcallyn", S),
    ("registrationdate", D),
    ("providergroupid", L),
    ("unconfirmedfamilysize", I),
    ("unconfirmedyearlyincome", DB),
)

CLAIM_TRANSACTION = _schema(
    ("transactionid", L),
    ("claimid", L),
    ("procedurecode", S),
    ("transactiontype", S),
    ("amount", DB),
    ("postdate", D),
)

PROCEDURE_CODE = _schema(
    ("procedurecode", S),
    ("procedurecodedescription", S),
    ("procedurecodegroup", S),
)

ZIP_CENTROID = _schema(
    ("zipcode", S),
    ("lng", DB),
    ("lat", DB),
)

SCHEMAS: dict[str, T.StructType] = {
    "appointment": APPOINTMENT,
    "appointmenttype": APPOINTMENT_TYPE,
    "department": DEPARTMENT,
    "provider": PROVIDER,
    "patient": PATIENT,
    "claimtransaction": CLAIM_TRANSACTION,
    "procedurecode": PROCEDURE_CODE,
    "zip_centroid": ZIP_CENTROID,
}
