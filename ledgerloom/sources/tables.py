"""Declared schemas and readers for the loan-servicing tables.

Every table is read with an explicit schema so that a drifted or partial
file fails loudly instead of being silently re-typed by inference.  Money is
decimal(18,2), rates decimal(7,3), timestamps are zone-less
(``timestamp_ntz``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(7, 3)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "deal_names": _schema(
        ("investor_number", T.IntegerType()),
        ("category", T.StringType()),
        ("deal_level_name", T.StringType()),
        ("deal_group", T.StringType()),
        ("client_name", T.StringType()),
    ),
    "employees": _schema(
        ("employee_id", T.LongType()),
        ("full_name", T.StringType()),
        ("network_id", T.StringType()),
        ("teller_id", T.StringType()),
        ("department", T.StringType()),
        ("hire_date", T.DateType()),
    ),
    "loan_general": _schema(
        ("account", T.LongType()),
        ("close_date", T.DateType()),
        ("maturity_date", T.DateType()),
        ("term", T.IntegerType()),
        ("prop_state", T.StringType()),
        ("county", T.StringType()),
        ("zip", T.StringType()),
        ("lien_position", T.IntegerType()),
        ("arm_contract_number", T.IntegerType()),
        ("rate_freeze_code", T.StringType()),
    ),
    "loan_month": _schema(
        ("account", T.LongType()),
        ("run_date", T.DateType()),
        ("investor_code", T.IntegerType()),
        ("close_code", T.IntegerType()),
        ("overall_mba", T.StringType()),
        ("principal_balance", MONEY),
        ("lien_position", T.IntegerType()),
        ("mba_payments_due", T.IntegerType()),
        ("ots_payments_due", T.IntegerType()),
        ("serv_begin_date", T.DateType()),
        ("fico", T.IntegerType()),
        ("note_rate", RATE),
        ("pi_constant", MONEY),
        ("uncoll_late_fee", MONEY),
        ("delq_route_code", T.IntegerType()),
        ("fieldman_code", T.StringType()),
    ),
    "loan_daily": _schema(
        ("account", T.LongType()),
        ("run_date", T.DateType()),
        ("investor_code", T.IntegerType()),
        ("close_code", T.IntegerType()),
        ("overall_mba", T.StringType()),
        ("principal_balance", MONEY),
        ("lien_position", T.IntegerType()),
        ("mba_payments_due", T.IntegerType()),
        ("fico", T.IntegerType()),
        ("note_rate", RATE),
        ("pi_constant", MONEY),
        ("uncoll_late_fee", MONEY),
        ("uncontrollable_reason", T.StringType()),
        ("high_risk_flag", T.StringType()),
        ("bad_phone_number", T.StringType()),
        ("last_attempt_date", T.DateType()),
        ("last_rpc_date", T.DateType()),
        ("ach_start_date", T.DateType()),
    ),
    "call_log": _schema(
        ("account", T.LongType()),
        ("call_start", TS),
        ("call_date", T.DateType()),
        ("agent_id", T.StringType()),
        ("call_description", T.StringType()),
        ("call_type", T.StringType()),
        ("attempt", T.IntegerType()),
        ("contact", T.IntegerType()),
        ("offered", T.IntegerType()),
        ("right_party_contact", T.IntegerType()),
        ("duration_sec", T.IntegerType()),
        ("loaded_at", TS),
    ),
    "loan_transactions": _schema(
        ("account", T.LongType()),
        ("tran_date", T.DateType()),
        ("report_date", T.DateType()),
        ("tran_code", T.StringType()),
        ("int_activity", MONEY),
        ("prin_activity", MONEY),
        ("late_chg_activity", MONEY),
        ("activity_total", MONEY),
        ("loaded_at", TS),
    ),
    "complaints": _schema(
        ("form_id", T.StringType()),
        ("account", T.LongType()),
        ("form_name", T.StringType()),
        ("complaint_type", T.StringType()),
        ("primary_reason", T.StringType()),
        ("secondary_reason", T.StringType()),
        ("received_ts", TS),
        ("completed_ts", TS),
        ("resolved_flag", T.IntegerType()),
        ("complaint_valid", T.StringType()),
    ),
    "activity_messages": _schema(
        ("account", T.LongType()),
        ("tran_date", T.DateType()),
        ("tran_time", T.StringType()),
        ("seq", T.IntegerType()),
        ("message", T.StringType()),
    ),
    "lossmit_apps": _schema(
        ("account", T.LongType()),
        ("application_id", T.LongType()),
        ("deal_id", T.LongType()),
        ("package_status", T.StringType()),
        ("package_result", T.StringType()),
        ("status_date", T.DateType()),
        ("app_start_date", T.DateType()),
        ("active_flag", T.StringType()),
        ("denial_id", T.LongType()),
        ("denial_reason", T.StringType()),
        ("denial_sent_date", T.DateType()),
    ),
    "liquidations": _schema(
        ("record_id", T.LongType()),
        ("account", T.LongType()),
        ("liq_date", T.DateType()),
        ("liq_type", T.StringType()),
        ("prin_bal", MONEY),
    ),
    "user_fields": _schema(
        ("account", T.LongType()),
        ("field_code", T.StringType()),
        ("field_value", T.StringType()),
        ("expiration_text", T.StringType()),
        ("begin_date", T.DateType()),
        ("end_date", T.DateType()),
        ("next_due_date", T.DateType()),
    ),
    "repayment_plans": _schema(
        ("plan_id", T.LongType()),
        ("account", T.LongType()),
        ("plan_status", T.StringType()),
        ("begin_date", T.DateType()),
        ("installments", T.ArrayType(_schema(("due_date", T.DateType()), ("amount", MONEY)))),
    ),
    "property_sales": _schema(
        ("sale_id", T.LongType()),
        ("account", T.LongType()),
        ("entered_date", T.DateType()),
        ("sale_date", T.DateType()),
        ("sale_status", T.StringType()),
    ),
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under a folder of ``NAME.parquet`` tables."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one servicing table with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, base).loan_month`` reads on first use."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)


def read_jdbc(spark: SparkSession, url: str, table: str | None = None,
              query: str | None = None, properties: dict | None = None) -> DataFrame:
    """Read a remote table (``table``) or a pass-through ``query`` over JDBC.

    The pass-through form lets the remote database run its own joins and
    filters, as a linked-server query would; Spark still prunes columns and
    pushes simple filters into the table form.
    """
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    reader = spark.read.format("jdbc").option("url", url)
    reader = reader.option("dbtable", table) if table else reader.option("query", query)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()
