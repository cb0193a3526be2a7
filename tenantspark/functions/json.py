"""JSON functions over JSON text columns: field access, typed containment, row images, arrays.

JSON is stored as text and parsed per use with ``try_parse_json`` into a
variant, which keeps the difference between ``7`` and ``"7"`` and never fails
a job on malformed text (malformed input simply matches nothing).
"""

from __future__ import annotations

import json
import re
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SIMPLE_KEY = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")
# From the end of the last match: anything but numbers, with strings skipped whole, then one number.
_NEXT_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'
_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_path(key: str) -> str:
    """A JSON path selecting a top-level key."""
    if _SIMPLE_KEY.match(key):
        return f"$.{key}"
    return "$['" + key.replace("\\", "\\\\").replace("'", "\\'") + "']"


def json_field(doc: Column | str, key: str) -> Column:
    """``doc ->> key``: a top-level value as text, null when absent or malformed.

    Strings come without quotes; numbers as written, such as ``129.90`` or ``1e3``.
    """
    # Inside brackets, text after the document makes it malformed too, or a second element.
    listed = F.try_parse_json(F.concat(F.lit("["), _col(doc), F.lit("]")))
    whole = listed.isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()
    value = F.get_json_object(_col(doc), key_path(key))
    # JSON readers rewrite fractions, so documents with a number at the key are read with quoted numbers.
    written = F.get_json_object(F.regexp_replace(_col(doc), _NEXT_NUMBER, '$1"$2"'), key_path(key))
    return F.when(whole, F.when(value.rlike("^-?[0-9]"), written).otherwise(value))


def _element_test(pattern):
    def test(e: Column) -> Column:
        return F.coalesce(_contains(e, pattern), F.lit(False))
    return test


def _contains(v: Column, pattern) -> Column:
    """Whether variant ``v`` contains the parsed JSON ``pattern`` (typed, objects recursive,
    arrays as subsets)."""
    if isinstance(pattern, dict):
        if not pattern:
            return F.schema_of_variant(v).startswith("OBJECT")
        parts = [_contains(F.try_variant_get(v, key_path(k), "variant"), pv) for k, pv in pattern.items()]
        out = parts[0]
        for p in parts[1:]:
            out = out & p
        return out
    if isinstance(pattern, list):
        arr = F.try_variant_get(v, "$", "array<variant>")
        out = arr.isNotNull()
        for pe in pattern:
            out = out & F.exists(arr, _element_test(pe))
        return out
    if pattern is None:
        return F.is_variant_null(v)
    kind = F.schema_of_variant(v)
    if isinstance(pattern, bool):
        return (kind == "BOOLEAN") & (F.try_variant_get(v, "$", "boolean") == F.lit(pattern))
    if isinstance(pattern, (int, float)):
        same = F.try_variant_get(v, "$", "double") == F.lit(float(pattern))
        if isinstance(pattern, int) and abs(pattern) < 10**29:  # doubles do not tell large integers apart
            same = same & (F.try_variant_get(v, "$", "decimal(38,9)") == F.lit(Decimal(pattern)))
        return kind.rlike(_NUMERIC) & same
    return (kind == "STRING") & (F.try_variant_get(v, "$", "string") == F.lit(str(pattern)))


def json_contains(doc: Column | str, pattern: str | dict | list) -> Column:
    """JSONB ``@>`` from the root: every pattern key present with a contained value.

    Scalars match with their type (1600 is not "1600", 1600 equals 1600.0),
    objects match recursively and arrays match when each pattern element is
    contained in some document element. Malformed documents never match.
    """
    pat = json.loads(pattern) if isinstance(pattern, str) else pattern
    return F.coalesce(_contains(F.try_parse_json(_col(doc)), pat), F.lit(False))


ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"


def iso_text(ts: Column | str) -> Column:
    """ISO-8601 text with microseconds and offset, in the session time zone (UTC in jobs)."""
    return F.date_format(_col(ts), ISO_MICROS)


def row_image(df: DataFrame, json_columns: tuple[str, ...] = ()) -> Column:
    """The whole row as a JSON object: nulls kept, timestamps as ISO text with
    microseconds, money as numbers and JSON text columns nested as values."""
    fields = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in json_columns:
            c = F.try_parse_json(c)
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = iso_text(c)
        fields.append(c.alias(f.name))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


LINE_ITEM = T.ArrayType(T.StructType([
    T.StructField("sku", T.StringType()),
    T.StructField("qty", T.IntegerType()),
    T.StructField("price", T.DecimalType(12, 2)),
]))


def line_item_array(doc: Column | str) -> Column:
    """An invoice's ``line_items`` as ``array<struct<sku, qty, price>>``; null unless a JSON array."""
    text = _col(doc)
    is_array = F.coalesce(F.schema_of_variant(F.try_parse_json(text)).startswith("ARRAY"), F.lit(False))
    return F.when(is_array, F.from_json(text, LINE_ITEM))
