"""File exports: CSV with a fixed header and JSON lines with explicit nulls.

Writers take the destination folder from the caller and never remove anything
there; a job run writes into a folder of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ISO_TS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
AUDIT_CSV_COLUMNS = ["log_id", "created_at", "tenant_id", "user_id", "table_name", "schema",
                     "operation", "row_id", "db_user"]


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """CSV with a header line, nulls as empty fields and ISO-8601 UTC timestamps.

    ``single_file`` is for results of bounded size (summaries); large exports
    keep one file per task, each with the header.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("errorifexists").option("header", True).option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", ISO_TS).csv(path))


def audit_csv_rows(audit: DataFrame) -> DataFrame:
    """Audit rows in export shape: fixed columns (no row images), one row per log id, newest first."""
    once = audit.dropDuplicates(["log_id"])
    return (once.select("log_id", "created_at", "tenant_id", "user_id", "table_name",
                        F.col("schema_name").alias("schema"), "operation", "row_id", "db_user")
                .orderBy(F.desc("created_at"), F.desc("log_id")))


def export_audit_csv(audit: DataFrame, path: str) -> DataFrame:
    """Write the audit rows as CSV under ``path`` and return the exported rows."""
    rows = audit_csv_rows(audit)
    write_csv(rows, path)
    return rows


def json_records(df: DataFrame) -> DataFrame:
    """Rows as export records: ids and JSON columns as text, money as decimal text and
    timestamps as ISO-8601 text with microseconds; ``tenant`` names the tenant's folder."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.TimestampType):
            c = F.date_format(c, ISO_TS)
        elif isinstance(f.dataType, T.DecimalType):
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return df.select(*cols, F.col("tenant_id").alias("tenant"))


def write_json_by_tenant(df: DataFrame, path: str) -> None:
    """JSON lines with explicit nulls, one folder per tenant (``tenant=<id>``) so that each
    tenant's records can be read alone; every record keeps its own ``tenant_id``.

    The write is rebalanced on the tenant: adaptive execution splits a tenant that
    is a third of the rows over several tasks and merges small tenants.
    """
    (df.hint("rebalance", "tenant").write.mode("errorifexists").partitionBy("tenant")
       .option("ignoreNullFields", False).json(path))
