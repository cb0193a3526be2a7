"""Secret scans over every version of every text, each distinct text scanned once per rule set.

Texts are addressed by their SHA-256. A ledger table keeps, per text and rule
version, the spans found. A scan looks up which texts the ledger lacks under the
current rules, scans only those, appends them, and joins the spans back to every
row that holds such a text. Everything runs in Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantspark.llm.tables import small, stored
from tenantspark.session import fresh_dir

#: Kind, pattern, group whose length counts and its least length, in order of precedence at equal starts.
RULES = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    # Runs of 24 and more are the long matches of [0-9a-f]+, without listing the short ones.
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
RULES_VERSION = "1"
LEDGER_SCHEMA = "blob binary, rules string, spans array<struct<start:long,kind_order:int,kind:string,end:long>>"
#: Most distinct new texts whose addresses (about 100 bytes each) are broadcast.
BROADCAST_BLOBS = 500_000


def _spans(text: Column, kind: str, order: int, pattern: str, group: int, least: int) -> Column:
    """Spans of the leftmost non-overlapping matches whose group is long enough.

    The texts between matches and the matches themselves add up to the positions.
    """
    rule = F.lit(pattern)
    steps = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, rule, F.lit(0)).alias("found"),
                         F.regexp_extract_all(text, rule, F.lit(group)).alias("value"))
    none = F.from_json(F.lit("[]"), "array<struct<start:bigint,kind_order:int,kind:string,end:bigint>>")

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + F.char_length(step["gap"])
        end = start + F.coalesce(F.char_length(step["found"]), F.lit(0))
        span = F.struct(start.cast("long").alias("start"), F.lit(order).alias("kind_order"), F.lit(kind).alias("kind"),
                        end.cast("long").alias("end"))
        return F.struct(end.cast("long").alias("at"),
                        F.when(F.char_length(step["value"]) >= least, F.array_append(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    found = F.aggregate(steps, F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans")), add,
                        lambda state: state["spans"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def secret_spans(text: Column) -> Column:
    """All secrets in a text by start, then kind; positions count code points, ends are exclusive."""
    return F.array_sort(F.concat(*[_spans(text, kind, i, pattern, group, least)
                                   for i, (kind, pattern, group, least) in enumerate(RULES)]))


def create_ledger(spark: SparkSession, path: str) -> str:
    """An empty ledger at a path that does not exist yet."""
    spark.createDataFrame([], LEDGER_SCHEMA).write.parquet(path)
    return path


def scan_versions(versions: DataFrame, ledger: str, rules: str = RULES_VERSION) -> DataFrame:
    """doc_id, blob and spans of every row of ``versions``, scanning only texts new to the ledger.

    A null text counts as empty; rows that repeat a doc_id or a text each get
    their spans. Other columns are not read. An empty table gives an empty result.
    """
    spark = versions.sparkSession
    addressed = versions.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "blob", F.unhex(F.sha2("text", 256)))
    paths = stored(addressed.select("doc_id", "blob"), "secret-paths")
    known = spark.read.schema(LEDGER_SCHEMA).parquet(ledger).where(F.col("rules") == rules).select("blob")
    unseen = stored(paths.groupBy("blob").agg(F.min("doc_id").alias("first_id")).join(known, "blob", "left_anti")
                    .withColumnRenamed("blob", "new_blob"), "secret-unseen")
    new = addressed.join(small(unseen, BROADCAST_BLOBS), (F.col("blob") == F.col("new_blob"))
                         & F.col("doc_id").eqNullSafe(F.col("first_id")))
    new.select("blob", F.lit(rules).alias("rules"), secret_spans(F.col("text")).alias("spans")).write.mode(
        "append").parquet(ledger)
    findings = spark.read.schema(LEDGER_SCHEMA).parquet(ledger).where(F.col("rules") == rules)
    found = stored(findings.where(F.size("spans") > 0).dropDuplicates(["blob"]).select("blob", "spans"), "secret-found")
    return paths.join(found, "blob", "left").select(
        "doc_id", "blob", F.coalesce("spans", F.from_json(F.lit("[]"), found.schema["spans"].dataType)).alias("spans"))


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in all documents: counts by kind, the spans and their digest."""
    ledger = create_ledger(spark, fresh_dir(spark, "secret-ledger") + "/ledger")
    found = scan_versions(spark.read.parquet(f"{root}/documents.parquet"), ledger)
    spans = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [_count("spans", kind).alias(f"n_{kind}") for kind, *_ in RULES]
    return found.select("doc_id", *counts, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))
