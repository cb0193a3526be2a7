"""Shingles that unrelated texts share are found although few texts have them; the texts are made up."""

import pyarrow as pa

from tenantspark.llm import jaccard_join


def test_early_shingles_are_compared_over_many_texts(monkeypatch):
    monkeypatch.setattr(jaccard_join, "COUNTED_TOGETHER", 1500)
    passage = " ".join(f"shared{i}" for i in range(200))
    texts = [passage + " " + " ".join(f"own{t}x{i}" for i in range(1800)) for t in range(3)]
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2, 3], "text": texts})
    found = [n for out in jaccard_join._describe(4, 85)(iter([batch])) for n in out.column("documents").to_pylist() if n]
    assert len(found) > 20 and set(found) <= {2, 3}
