"""Capture of row changes from a stream of writes, with each row's values before and after.

The feed is a folder where committed writes land as Parquet files, in ``seq`` order
and delivered at least once. Its writes carry only what they set, so a before image has
to come from what was there: streaming state keeps the last image of each row that
the stream has written, and a row's first write meets the tables as stored before
the stream. State therefore grows with the rows written, not with the tables.

Writes are known by tenant, table and row key and count as committed; nothing is
checked. An insert of a present row and a change of an absent one change nothing. Progress
and state lie in the checkpoint folder and the file sink lists finished batches only, so a
stopped capture goes on without losing or doubling a change. Writes of a seq that a row
has already seen are skipped.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tenantspark.operators.audit import JSON_COLUMNS, image
from tenantspark.sources.tables import API_TABLE_NAMES, MAX_LENGTHS, PRIMARY_KEYS, SCHEMAS, read_table

WRITES = "seq long, txn_id long, tenant_id string, table_name string, operation string, row_key string, body string"
CHANGES = "seq long, tenant_id string, table_name string, row_key string, operation string, old_value string, new_value string"
CAPTURED = ("products", "orders", "order_items")
# What an insert stores in columns that its body leaves out; the others are null.
DEFAULTS = {"products": {"price": 0, "sku": ""}, "orders": {"total_amount": 0, "status": "pending"}, "order_items": {}}
KEYS = ["tenant_id", "table_name", "row_key"]


def _fits(value, kind: T.DataType, name: str, longest: int | None) -> bool:
    """Whether a JSON value can be stored in a column."""
    if value is None:
        return True
    if name in JSON_COLUMNS:
        return isinstance(value, (dict, list))
    if isinstance(kind, T.BooleanType):
        return isinstance(value, bool)
    if isinstance(kind, T.StringType):
        return isinstance(value, str) and (longest is None or len(value) <= longest)
    if isinstance(value, bool) or not isinstance(value, (int, Decimal)):
        return False
    if isinstance(kind, T.IntegerType):
        return value == int(value) and abs(value) < 2**31
    return True


def written_values(table: str, body: str | None) -> dict:
    """The columns that a write's body sets; unknown columns and values that don't fit are left out."""
    try:
        given = json.loads(body or "", parse_float=Decimal)
    except ValueError:
        given = None
    stored = API_TABLE_NAMES[table]
    values = {}
    for field in SCHEMAS[stored].fields:
        name, kind = field.name, field.dataType
        if (not isinstance(given, dict) or name not in given or name in (PRIMARY_KEYS[stored], "tenant_id")
                or isinstance(kind, T.TimestampType) or not _fits(given[name], kind, name, MAX_LENGTHS.get(stored, {}).get(name))):
            continue
        value = given[name]
        if value is not None and isinstance(kind, T.DecimalType):
            try:
                value = Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)
            except InvalidOperation:
                continue
            if abs(value) >= 10 ** (kind.precision - kind.scale):
                continue
        values[name] = int(value) if value is not None and isinstance(kind, T.IntegerType) else value
    return values


def after_write(row: dict | None, key: tuple[str, str, str], operation: str, body: str | None) -> dict | None:
    """A row after a write, None if it is gone."""
    tenant, table, row_key = key
    if operation == "DELETE":
        return None
    if row is None:
        stored = API_TABLE_NAMES[table]
        row = dict.fromkeys(SCHEMAS[stored].names) | DEFAULTS[table] | {PRIMARY_KEYS[stored]: row_key, "tenant_id": tenant}
    row = row | written_values(table, body)
    if table == "order_items" and None not in (row["quantity"], row["unit_price"]):
        row["line_total"] = row["quantity"] * row["unit_price"]
    return row


def _follow(key: tuple[str, str, str], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The changes of one row in one micro-batch; the state holds its last seq and image.

    Most rows have a write or two, so what a frame costs by column counts: writes come as
    one JSON object each, and a change leaves as one array of its columns' text.
    """
    writes: dict[int, dict] = {}
    for batch in batches:
        for write in map(json.loads, batch["write"]):
            writes.setdefault(write["seq"], write)
    last, text = state.get if state.exists else (None, writes[min(writes)].get("stored"))
    changes = []
    for seq, write in sorted(writes.items()):
        if last is not None and seq <= last:
            continue
        last, operation = seq, write.get("operation")
        if (operation == "INSERT") == (text is not None):
            continue
        row = json.loads(text, parse_float=Decimal) if text is not None else None
        new = after_write(row, key, operation, write.get("body"))
        old, text = text, None if new is None else json.dumps(new, default=float, ensure_ascii=False)
        changes.append([str(seq), *key, operation, old, text])
    state.update((last, text))
    if changes:
        yield pd.DataFrame({"change": changes})


def with_stored_rows(writes: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Each write with the image of its row as stored before the stream, if there was one."""
    def one(table: str) -> DataFrame:
        stored = API_TABLE_NAMES[table]
        rows = tables[stored].select([F.col(c).alias(f"old_{c}") for c in SCHEMAS[stored].names])
        own = (F.col("row_key") == F.col(f"old_{PRIMARY_KEYS[stored]}")) & (F.col("tenant_id") == F.col("old_tenant_id"))
        return writes.where(F.col("table_name") == table).join(rows, own, "left").select(
            *KEYS, "seq", "operation", "body", image(stored, "old_").alias("stored"))
    return reduce(DataFrame.unionByName, [one(t) for t in CAPTURED])


def capture_row_changes(spark: SparkSession, feed: str, tables: str, target: str, checkpoint: str,
                        files_per_batch: int | None = None, state_partitions: int | None = None) -> None:
    """Append the changes of all writes in the feed now to ``target``, then stop (resumable).

    ``tables`` is the folder of the business tables as they were before the first
    write; it must stay so. Inserted rows have no creation time, as writes carry none.
    The number of state partitions (default: the cluster's parallelism) is fixed at the first start.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "UTC")
    session.conf.set("spark.sql.shuffle.partitions", str(state_partitions or spark.sparkContext.defaultParallelism))
    reader = session.readStream.schema(WRITES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stored = {API_TABLE_NAMES[t]: read_table(session, tables, API_TABLE_NAMES[t]) for t in CAPTURED}
    writes = with_stored_rows(reader.parquet(feed), stored).select(
        *KEYS, F.to_json(F.struct("seq", "operation", "body", "stored")).alias("write"))
    followed = writes.groupBy(*KEYS).applyInPandasWithState(
        _follow, "change array<string>", "seq long, image string", "append", GroupStateTimeout.NoTimeout)
    changes = followed.select(*[F.col("change")[i].cast(f.dataType).alias(f.name)
                                for i, f in enumerate(T.StructType.fromDDL(CHANGES).fields)])
    changes.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start().awaitTermination()


def read_row_changes(spark: SparkSession, target: str) -> DataFrame:
    """Captured changes with the amount (price, total_amount or unit_price) and the label (sku,
    status or product_id) before and after each."""
    def either(image_column: str, products: str, orders: str, items: str):
        field = lambda name: F.get_json_object(image_column, f"$.{name}")
        return F.when(F.col("table_name") == "products", field(products)).when(
            F.col("table_name") == "orders", field(orders)).otherwise(field(items))
    amount = lambda c: either(c, "price", "total_amount", "unit_price").cast("decimal(12,2)")
    label = lambda c: either(c, "sku", "status", "product_id")
    return spark.read.schema(CHANGES).parquet(target).select(
        "seq", *KEYS, "operation", amount("old_value").alias("old_amount"), amount("new_value").alias("new_amount"),
        label("old_value").alias("old_label"), label("new_value").alias("new_label"))
