"""Pipeline stages decide row by row; rows here are made up, with ids that repeat or are missing."""

import corpus_pipeline
import pytest

from tenantspark.llm.chat_format import format_conversations, read_back
from tenantspark.llm.exact_dedup import drop_copies

COLUMNS = "doc_id long, text string, lang string, _row string"
STORY = " ".join(f"word{i}" for i in range(60))
PASSAGE = " ".join(f"passage{i}" for i in range(30))


@pytest.fixture()
def benchmark_dir(spark, tmp_path):
    spark.createDataFrame([(1, PASSAGE), (2, "other"), (3, None)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_near_copies_by_row(spark):
    rows = [(3, STORY, "en", "a"), (5, STORY + " more", "en", "b"), (5, "an unrelated text with its own id", None, "c"),
            (None, STORY + " again", None, "d"), (None, "another text that nothing else is like", None, "e"), (7, None, None, "f")]
    kept = corpus_pipeline.keep_dissimilar(spark, spark.createDataFrame(rows, COLUMNS), "")
    assert kept.columns == ["doc_id", "text", "lang", "_row"]
    found = {r["_row"] for r in kept.collect()}
    assert len(found & set("abd")) == 1 and found >= set("cef")


def test_benchmark_passages_by_row(spark, benchmark_dir):
    rows = [(5, f"before {PASSAGE} after", "en", "a"), (5, "a clean text", "en", "b"), (None, PASSAGE, "en", "c"),
            (None, "another clean text", "en", "d"), (1, "other words and other things", "en", "e"), (2, None, None, "f")]
    kept = corpus_pipeline.keep_uncontaminated(spark, spark.createDataFrame(rows, COLUMNS), benchmark_dir)
    assert {r["_row"] for r in kept.collect()} == set("bdef")


def test_exact_copies_keep_a_clashing_column(spark):
    rows = [(1, "a", None, "x"), (2, "a", None, "y"), (3, "b", None, "z")]
    kept = drop_copies(spark.createDataFrame(rows, COLUMNS))
    assert kept.columns == ["doc_id", "text", "lang", "_row"] and {r["_row"] for r in kept.collect()} == {"y", "z"}


def test_empty_stages(spark, benchmark_dir):
    docs = spark.createDataFrame([], COLUMNS)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, benchmark_dir).count() == 0


def test_roles_that_look_like_markers(spark):
    roles = ["end", ">\nuser", "<|end|>\n", "\\end", "\\\\", "", None, "|", "|>\n", "<"]
    talk = spark.createDataFrame([(1, i, role, "<|end|>\nhi|>\n") for i, role in enumerate(roles)],
                                 "conv_id long, turn int, role string, text string")
    assert read_back(format_conversations(talk)).first()["n_turns"] == len(roles)
