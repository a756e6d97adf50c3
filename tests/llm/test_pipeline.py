"""The pipeline as a whole: what its stages decide shows in the token table."""

from __future__ import annotations

import os

import corpus_pipeline
from fleetlens.llm.tables import corpus_table


def test_token_table_holds_the_documents_that_all_stages_keep(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = sorted(corpus_pipeline.run(spark, root).collect(), key=lambda r: r.start)
    assert all(a.start + a.n_tokens == b.start for a, b in zip(rows, rows[1:])) and rows[0].start == 0
    docs = corpus_table(spark, root, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
        assert docs.columns == corpus_table(spark, root, "documents").columns
    assert sorted(r.doc_id for r in docs.select("doc_id").collect()) == sorted(r.doc_id for r in rows)
    assert 0 < len(rows)
