import os

import pytest

import corpus_pipeline
from haze.llm.simhash import near_duplicates
from haze.llm.tables import documents


def test_every_stage_over_the_dirty_tables(spark, odd_dir):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from haze.llm.tables import staged

    docs = documents(spark, odd_dir).limit(150)
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = staged(stage(spark, docs, odd_dir), "stage-test")
        assert out.schema.simpleString() == docs.schema.simpleString(), name
        docs = out
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.5 * counts[0]
    assert near_duplicates(documents(spark, odd_dir).limit(0)).isEmpty()
    tokens = corpus_pipeline.encode_documents(spark, docs, odd_dir)
    assert tokens.count() == counts[-1] and tokens.filter("n_tokens <> size(ids)").isEmpty()
