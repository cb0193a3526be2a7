"""API write requests as data: one row per request id with its parsed JSON body.

A body key that is present with ``null`` differs from an absent key: the first
sets a column to null, the second leaves it alone. Bodies are parsed once into
a variant (malformed text gives null), and fields are read with typed,
non-failing accessors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantspark.functions.json import key_path

DATA_WRITES = ("insert_data", "update_data", "delete_data")
USER_WRITES = ("create_user", "update_user", "delete_user")
WRITE_ACTIONS = DATA_WRITES + USER_WRITES
NUMERIC_KINDS = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)"


def once(requests: DataFrame) -> DataFrame:
    """One row per request id (repeated deliveries are identical copies)."""
    return requests.dropDuplicates(["request_id"])


# Body fields the write checks and defaults look at; each is extracted once per request.
FIELDS = ("name", "description", "sku", "price", "is_active", "attributes", "status", "total_amount",
          "currency", "shipping_addr", "notes", "user_id", "email", "role", "password_hash")


def _f(key: str) -> str:
    return f"_f_{key}"


def _k(key: str) -> str:
    return f"_k_{key}"


def with_body(requests: DataFrame) -> DataFrame:
    """Adds ``_b`` (the body as a variant, null when malformed), ``_obj`` (body is an object)
    and, per known field, its value (``_f_<key>``) and JSON type (``_k_<key>``)."""
    out = requests.selectExpr(
        "*", "try_parse_json(body) AS _b",
        "coalesce(startswith(schema_of_variant(try_parse_json(body)), 'OBJECT'), false) AS _obj")
    out = out.selectExpr("*", *[f"CASE WHEN _obj THEN try_variant_get(_b, '{key_path(k)}', 'variant') END AS {_f(k)}"
                                for k in FIELDS])
    return out.selectExpr("*", *[f"schema_of_variant({_f(k)}) AS {_k(k)}" for k in FIELDS])


# SQL text of the field accessors; checks are composed as SQL so that a whole
# rule set becomes one expression (and one call into the JVM).

def sql_present(k: str) -> str:
    return f"({_f(k)} IS NOT NULL)"


def sql_null(k: str) -> str:
    return f"coalesce(is_variant_null({_f(k)}), false)"


def sql_given(k: str) -> str:
    return f"({_f(k)} IS NOT NULL AND NOT coalesce(is_variant_null({_f(k)}), false))"


def sql_text(k: str) -> str:
    return f"try_variant_get({_f(k)}, '$', 'string')"


def sql_is_number(k: str) -> str:
    return f"coalesce({_k(k)} RLIKE '{NUMERIC_KINDS}', false)"


def sql_money(k: str) -> str:
    return (f"CASE WHEN {sql_is_number(k)} THEN "
            f"try_cast(round(try_variant_get({_f(k)}, '$', 'decimal(38,10)'), 2) AS DECIMAL(12,2)) END")


def sql_boolean(k: str) -> str:
    return f"CASE WHEN {_k(k)} = 'BOOLEAN' THEN try_variant_get({_f(k)}, '$', 'boolean') END"


def sql_is_object(k: str) -> str:
    return f"coalesce(startswith({_k(k)}, 'OBJECT'), false)"


def field(key: str) -> Column:
    """The body's value at ``key`` as a variant: SQL null when absent, variant null when null."""
    return F.col(_f(key))


def present(key: str) -> Column:
    return F.expr(sql_present(key))


def is_json_null(key: str) -> Column:
    return F.expr(sql_null(key))


def kind(key: str) -> Column:
    return F.col(_k(key))


def text(key: str) -> Column:
    """A string field as text; numbers and booleans as their text; null when absent or null."""
    return F.expr(sql_text(key))


def boolean(key: str) -> Column:
    return F.expr(sql_boolean(key))


def is_number(key: str) -> Column:
    return F.expr(sql_is_number(key))


def money(key: str) -> Column:
    """A JSON number as decimal(12,2) rounded half up; null when not a number or too large."""
    return F.expr(sql_money(key))


def is_object_field(key: str) -> Column:
    return F.expr(sql_is_object(key))


def json_text(key: str) -> Column:
    """A nested JSON value as JSON text."""
    return F.expr(f"to_json({_f(key)})")


def strip_fields(df: DataFrame) -> DataFrame:
    """Drops the parsed body columns."""
    return df.drop("_b", "_obj", *[_f(k) for k in FIELDS], *[_k(k) for k in FIELDS])


def writes(api_requests: DataFrame, actions=WRITE_ACTIONS) -> DataFrame:
    """Write requests of the given actions, one row per request id, with parsed bodies."""
    return with_body(once(api_requests.where(F.col("action").isin(list(actions)))))
