"""Declared schemas of the platform's tables and a reader that always applies them.

Tables are read with an explicit schema, never inferred, so that ids such as
``001`` stay text and money stays ``decimal(12,2)`` whatever the files hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
LIMIT_GB = T.DecimalType(10, 2)
TS = T.TimestampType()
S = T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "tier_config": _schema(
        ("tier", S), ("max_users", T.IntegerType()), ("max_storage_gb", LIMIT_GB),
        ("allowed_models", T.ArrayType(S)), ("description", S)),
    "tenants": _schema(
        ("tenant_id", S), ("name", S), ("slug", S), ("tier", S), ("model", S), ("status", S),
        ("schema_name", S), ("db_name", S), ("max_users", T.IntegerType()),
        ("max_storage_gb", LIMIT_GB), ("created_at", TS), ("updated_at", TS),
        ("deactivated_at", TS), ("metadata", S)),
    "tenant_users": _schema(
        ("user_id", S), ("tenant_id", S), ("email", S), ("password_hash", S), ("role", S),
        ("is_active", T.BooleanType()), ("last_login_at", TS), ("created_at", TS),
        ("updated_at", TS), ("metadata", S)),
    "local_users": _schema(
        ("user_id", S), ("db_name", S), ("email", S), ("role", S),
        ("is_active", T.BooleanType()), ("created_at", TS)),
    "products": _schema(
        ("product_id", S), ("tenant_id", S), ("name", S), ("description", S), ("price", MONEY),
        ("sku", S), ("is_active", T.BooleanType()), ("attributes", S), ("created_at", TS),
        ("updated_at", TS)),
    "shop_orders": _schema(
        ("order_id", S), ("tenant_id", S), ("user_id", S), ("status", S), ("total_amount", MONEY),
        ("currency", S), ("shipping_addr", S), ("notes", S), ("created_at", TS), ("updated_at", TS)),
    "order_items": _schema(
        ("item_id", S), ("tenant_id", S), ("order_id", S), ("product_id", S),
        ("quantity", T.IntegerType()), ("unit_price", MONEY), ("line_total", MONEY),
        ("created_at", TS)),
    "invoices": _schema(
        ("invoice_id", S), ("tenant_id", S), ("order_id", S), ("invoice_number", S),
        ("issued_at", TS), ("due_at", TS), ("paid_at", TS), ("amount_due", MONEY),
        ("amount_paid", MONEY), ("status", S), ("line_items", S)),
    "audit_log": _schema(
        ("log_id", T.LongType()), ("tenant_id", S), ("user_id", S), ("table_name", S),
        ("schema_name", S), ("operation", S), ("row_id", S), ("old_value", S), ("new_value", S),
        ("db_user", S), ("ip_address", S), ("created_at", TS)),
    "audit_inbox": _schema(
        ("log_id", T.LongType()), ("tenant_id", S), ("user_id", S), ("table_name", S),
        ("schema_name", S), ("operation", S), ("row_id", S), ("old_value", S), ("new_value", S),
        ("db_user", S), ("created_at", TS)),
    "api_requests": _schema(
        ("request_id", S), ("received_at", TS), ("action", S), ("caller_user_id", S),
        ("caller_tenant_id", S), ("caller_role", S), ("target_tenant_id", S), ("table_name", S),
        ("txn_id", T.LongType()), ("seq", T.LongType()), ("row_key", S), ("body", S), ("email", S)),
    "signup_requests": _schema(
        ("request_id", S), ("received_at", TS), ("name", S), ("slug", S), ("tier", S),
        ("model", S), ("admin_email", S), ("admin_password_hash", S), ("metadata", S)),
    "latency_samples": _schema(
        ("run_id", T.LongType()), ("operation", S), ("model", S), ("tenant_count", T.IntegerType()),
        ("latency_ms", T.DoubleType()), ("cached", T.BooleanType()), ("success", T.BooleanType())),
}

# The four business tables, by their stored name, and the name the API uses.
BUSINESS_TABLES = ("products", "shop_orders", "order_items", "invoices")
API_TABLE_NAMES = {"products": "products", "orders": "shop_orders",
                   "order_items": "order_items", "invoices": "invoices"}
STORED_TO_API = {v: k for k, v in API_TABLE_NAMES.items()}

PRIMARY_KEYS = {
    "tenants": "tenant_id", "tenant_users": "user_id", "tier_config": "tier",
    "audit_log": "log_id", "products": "product_id", "shop_orders": "order_id",
    "order_items": "item_id", "invoices": "invoice_id", "local_users": "user_id",
}

# Allowed values of the enumerated columns.
TIERS = ("free", "pro", "enterprise")
MODELS = ("shared_schema", "schema_per_tenant", "db_per_tenant")
TENANT_STATUSES = ("active", "suspended", "deactivated")
ROLES = ("superadmin", "tenant_admin", "tenant_user", "tenant_readonly")
OPERATIONS = ("INSERT", "UPDATE", "DELETE")
ORDER_STATUSES = ("pending", "confirmed", "shipped", "delivered", "cancelled", "refunded")
INVOICE_STATUSES = ("draft", "issued", "paid", "overdue", "void")

# Required (non-null) columns of the business tables; the rest are optional.
REQUIRED = {
    "products": ("product_id", "tenant_id", "name", "price", "sku", "is_active", "attributes",
                 "created_at", "updated_at"),
    "shop_orders": ("order_id", "tenant_id", "user_id", "status", "total_amount", "currency",
                    "shipping_addr", "created_at", "updated_at"),
    "order_items": ("item_id", "tenant_id", "order_id", "product_id", "quantity", "unit_price",
                    "line_total", "created_at"),
    "invoices": ("invoice_id", "tenant_id", "order_id", "invoice_number", "issued_at",
                 "amount_due", "amount_paid", "status", "line_items"),
}

# Declared maximum lengths of text columns.
MAX_LENGTHS = {
    "products": {"name": 255, "sku": 100},
    "shop_orders": {"currency": 3},
    "invoices": {"invoice_number": 50},
    "tenants": {"name": 255, "slug": 100, "schema_name": 100, "db_name": 100},
    "tenant_users": {"email": 320},
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def distinct_by(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key; used where copies of a row are identical by promise."""
    return df.dropDuplicates([key])
