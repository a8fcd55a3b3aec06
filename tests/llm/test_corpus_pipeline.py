"""The whole pipeline on small and on odd tables."""

import pytest

import corpus_pipeline
from pitchlens.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_stages_keep_columns_and_only_known_documents(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    docs = read_table(spark, data_dir, "documents")
    ids = {r[0] for r in docs.select("doc_id").collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, data_dir).checkpoint()
        assert after.columns == docs.columns
        kept = {r[0] for r in after.select("doc_id").collect()}
        assert kept <= ids and len(kept) > len(ids) / 2
        docs, ids = after, kept
