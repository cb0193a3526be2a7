"""Writes that run one after another, decided for the whole batch at once.

Whether a write passes can depend on earlier ones: a deleted row is gone, a
deleted product frees its SKU, a deleted order no longer holds its products.
All of these are counts per key: how many rows have this id, hold this SKU, or
refer to this parent. Stored rows give each count's start, every write adds or
takes away, and a running sum tells each write what it meets.

A rejected transaction leaves nothing behind, and which ones are rejected is
only known from the sums. So the sums are repeated with the last outcome until it
no longer changes. A transaction's outcome depends on earlier ones only, hence
there is exactly one such outcome, and the passes needed follow the longest chain
of transactions that decide each other, not the number of conflicts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

KEY = ["_what", "_tenant", "_id"]
PLACE = ["_start", "_txn", "_seq", "request_id", "_step"]
LAST = 2 ** 63 - 1  # writes without a sequence number come last
# Steps of one write: it gives up its old key, is checked, then takes effect.
RELEASE, CHECK, EFFECT = 0, 1, 2


def _mark(when: str, what: str, tenant: str, key: str, delta: int = 0, test: str | None = None) -> str:
    """SQL for one count that a write checks (``test`` is the reason if it fails) or changes."""
    step, reason = (CHECK, f"'{test}'") if test else (EFFECT, "NULL")
    return (f"CASE WHEN {when} THEN named_struct('_what', {what}, '_tenant', {tenant}, '_id', {key}, '_step', {step}, "
            f"'_delta', {delta}L, '_test', CAST({reason} AS STRING)) END")


MARKS = "filter(array(" + ", ".join([
    _mark("_entity IS NOT NULL", "_entity", "target_tenant_id", "row_key", test="not_found"),
    _mark("kind = 'insert_order'", "'users'", "target_tenant_id", "_order_user", test="fk"),
    _mark("_uk IS NOT NULL", "_uk", "target_tenant_id", "_uv", test="unique"),
    _mark("kind LIKE 'delete%'", "concat(_entity, '_children')", "''", "row_key", test="referenced"),
    _mark("kind LIKE 'delete%'", "_entity", "target_tenant_id", "row_key", -1),
    _mark("kind = 'insert_order'", "'users_children'", "''", "_order_user", 1),
    _mark("_uk IS NOT NULL", "_uk", "target_tenant_id", "_uv", 1),
]) + "), m -> m IS NOT NULL)"


def _placed(assessed: DataFrame) -> DataFrame:
    """Writes without a failure of their own, with the place of their transaction in the order."""
    seq = F.coalesce(F.col("seq"), F.lit(LAST))
    starts = assessed.groupBy("_txn").agg(F.min(seq).alias("_start"))
    return assessed.where(F.col("reason").isNull()).withColumn("_seq", seq).join(starts, "_txn")


def _cascades(writes: DataFrame, stored) -> DataFrame:
    """What deletes take along: an order's hold on its user and products, a user's e-mail address."""
    gone = writes.where(F.col("kind").isin("delete_order", "delete_user")).select(
        "kind", F.col("target_tenant_id").alias("tenant_id"), F.col("row_key"), *PLACE[:-1])
    orders = gone.where("kind = 'delete_order'").withColumnRenamed("row_key", "order_id")
    users = gone.where("kind = 'delete_user'").withColumnRenamed("row_key", "user_id")
    own = stored.orders.select("tenant_id", "order_id", "user_id").join(orders, ["tenant_id", "order_id"])
    items = stored.items.select("order_id", "product_id").join(own.drop("user_id"), "order_id")
    mails = stored.users.select("tenant_id", "user_id", "email").join(users, ["tenant_id", "user_id"])

    def less(rows: DataFrame, what: str, tenant: Column, key: str, step: int) -> DataFrame:
        return rows.select(F.lit(what).alias("_what"), tenant.alias("_tenant"), F.col(key).alias("_id"),
                           F.lit(step).alias("_step"), F.lit(-1).cast("long").alias("_delta"),
                           F.lit(None).cast("string").alias("_test"), *PLACE[:-1])
    return (less(own, "users_children", F.lit(""), "user_id", EFFECT)
            .unionByName(less(items, "products_children", F.lit(""), "product_id", EFFECT))
            .unionByName(less(mails, "email", F.col("tenant_id"), "email", RELEASE)))


def _at_start(rows: DataFrame) -> DataFrame:
    """Places stored rows before every write."""
    return rows.selectExpr("*", "-1L AS _start", "CAST(NULL AS STRING) AS _txn", "-1L AS _seq",
                           "CAST(NULL AS STRING) AS request_id", f"{RELEASE} AS _step")


def _stored_counts(marks: DataFrame, stored) -> DataFrame:
    """The count that each key of the batch starts from."""
    wanted = marks.select(*KEY).distinct()

    def held(table: DataFrame, what: str, key: str, per_tenant: bool = True) -> DataFrame:
        rows = table.select(F.lit(what).alias("_what"), (F.col("tenant_id") if per_tenant else F.lit("")).alias("_tenant"),
                            F.col(key).alias("_id"))
        return rows.join(wanted.where(F.col("_what") == what), KEY, "left_semi")
    rows = (held(stored.products, "products", "product_id")
            .unionByName(held(stored.orders, "orders", "order_id"))
            .unionByName(held(stored.users, "users", "user_id"))
            .unionByName(held(stored.products, "sku", "sku"))
            .unionByName(held(stored.users, "email", "email"))
            .unionByName(held(stored.items, "products_children", "product_id", False))
            .unionByName(held(stored.invoices, "orders_children", "order_id", False))
            .unionByName(held(stored.orders, "users_children", "user_id", False)))
    counts = rows.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_delta"))
    return _at_start(counts.withColumn("_test", F.lit(None).cast("string")))


def _sku_moves(writes: DataFrame, stored) -> DataFrame:
    """The SKUs that each product named by the batch has in turn: the stored one, then each new one."""
    moves = writes.where("kind = 'delete_product' OR (kind = 'update_product' AND _uk IS NOT NULL)").select(
        F.col("target_tenant_id").alias("_tenant"), "row_key", F.col("_uv").alias("_sku"),
        *PLACE[:-1], F.lit(RELEASE).alias("_step"))
    first = stored.products.select(F.col("tenant_id").alias("_tenant"), F.col("product_id").alias("row_key"),
                                   F.col("sku").alias("_sku"))
    return moves.unionByName(_at_start(first.join(moves.select("_tenant", "row_key").distinct(),
                                                  ["_tenant", "row_key"], "left_semi")))


def _before(keys: list[str]) -> tuple:
    """Everything before a write under its key, and what its own transaction did before it."""
    frame = (Window.unboundedPreceding, -1)
    return (Window.partitionBy(*keys).orderBy(*PLACE).rowsBetween(*frame),
            Window.partitionBy(*keys, "_txn").orderBy(*PLACE).rowsBetween(*frame))


def _failures(marks: DataFrame, moves: DataFrame, rejected: DataFrame) -> DataFrame:
    """The first failing check of each write, given the transactions that leave nothing behind."""
    def flagged(rows: DataFrame) -> DataFrame:
        return (rows.join(rejected.withColumn("_undone", F.lit(True)), "_txn", "left")
                    .withColumn("_undone", F.coalesce("_undone", F.lit(False))))
    everything, own = _before(["_tenant", "row_key"])
    held = F.coalesce(F.last(F.when(F.col("_undone"), F.col("_sku")), True).over(own),
                      F.last(F.when(~F.col("_undone"), F.col("_sku")), True).over(everything))
    released = (flagged(moves).withColumn("_id", held).where("request_id IS NOT NULL AND _id IS NOT NULL")
                .selectExpr("'sku' AS _what", "_tenant", "_id", "-1L AS _delta", "CAST(NULL AS STRING) AS _test",
                            *PLACE, "_undone"))
    everything, own = _before(KEY)
    count = (F.coalesce(F.sum(F.when(~F.col("_undone"), F.col("_delta"))).over(everything), F.lit(0))
             + F.coalesce(F.sum(F.when(F.col("_undone"), F.col("_delta"))).over(own), F.lit(0)))
    met = flagged(marks).unionByName(released).withColumn("_count", count)
    failed = met.where("(_test IN ('not_found', 'fk') AND _count <= 0) OR (_test IN ('unique', 'referenced') AND _count > 0)")
    rank = F.expr("array_position(array('not_found', 'fk', 'unique', 'referenced'), _test)")
    return failed.groupBy("request_id", "_txn").agg(F.min_by("_test", rank).alias("_failure"))


def settle(assessed: DataFrame, stored) -> DataFrame:
    """Runs transactions by their first write's place, their writes by ``seq``, then ``request_id``.

    ``assessed`` has one row per write with the ``reason`` it fails for by itself,
    if any. A failing write undoes its transaction: its other writes get the reason
    ``transaction``, unless they fail as well. Ids of inserted rows are made on
    insert, so no write of the same batch can name them.
    """
    writes = _placed(assessed).checkpoint(eager=True)
    marks = (writes.select(F.explode(F.expr(MARKS)).alias("_m"), *PLACE[:-1]).select("_m.*", *PLACE[:-1])
                   .unionByName(_cascades(writes, stored))).checkpoint(eager=True)
    marks = marks.unionByName(_stored_counts(marks, stored)).checkpoint(eager=True)
    moves = _sku_moves(writes, stored).checkpoint(eager=True)
    unfit = assessed.where(F.col("reason").isNotNull()).select("_txn").distinct().checkpoint(eager=True)
    rejected = unfit
    while True:
        failures = _failures(marks, moves, rejected).checkpoint(eager=True)
        now = unfit.unionByName(failures.select("_txn")).distinct()
        changed = (now.withColumn("_now", F.lit(1)).join(rejected.withColumn("_was", F.lit(1)), "_txn", "full")
                      .where("_now IS NULL OR _was IS NULL"))
        if changed.isEmpty():
            break
        rejected = now.checkpoint(eager=True)
    return (assessed.join(failures.drop("_txn"), "request_id", "left")
                    .join(rejected.withColumn("_undone", F.lit(True)), "_txn", "left")
                    .withColumn("reason", F.when(F.col("_undone"), F.coalesce("reason", "_failure", F.lit("transaction"))))
                    .drop("_failure", "_undone"))
