"""Every corpus operator over documents whose id, text or language is missing."""

import os

import pytest

import corpus_pipeline
from haze.llm import contamination, language, quality, repeats, sharding, simhash, spotsigs, token_files, toxicity, word_bpe
from haze.llm.tables import staged
from haze.session import scratch_path

PASSAGE = " ".join(f"passage{i}" for i in range(40))
FIRST, SECOND = f"The first text says {PASSAGE} and ends", f"A second one says {PASSAGE} and goes on"
ROWS = [(None, FIRST, "en"), (None, None, None), (None, "", "en"), (3, SECOND, None), (4, None, "en"), (3, SECOND, None),
        (9, "the river bends behind the old town and you can walk there", "en")]
EVERY_ID = [-1, -1, -1, 3, 3, 4, 9]


@pytest.fixture(scope="module")
def docs(spark):
    # More columns, named like those that operators add or use inside.
    more = "score double, part int, bucket int, kept int, component_id int, term string, key int, quality_score int, `a b` int"
    rows = [(*r, 0.5, 1, 1, 1, 1, "x", 1, 1, 1) for r in ROWS]
    return staged(spark.createDataFrame(rows, f"doc_id long, text string, lang string, {more}"), "unnamed-documents")


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(3, 1, 0), (9, 0, 1), (None, 1, 1), (4, None, None)], "doc_id long, quality int, toxic int")


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame([(1, PASSAGE), (None, None)], "item_id long, text string")


def ids(rows):
    return sorted(-1 if r["doc_id"] is None else r["doc_id"] for r in rows)


def test_every_row_gets_a_score_or_place(docs, labels):
    for result in (quality.with_score(docs, quality.fit(docs, labels)), toxicity.toxicity(docs, labels),
                   language.label_spans(docs, language.fit(docs)), sharding.assign_shards(docs, 4),
                   simhash.near_duplicates(docs)):
        assert ids(result.collect()) == EVERY_ID, result.columns


def test_rows_without_id_keep_their_text(docs):
    got = repeats.remove_repeats(docs).collect()
    assert ids(got) == EVERY_ID
    assert all(r["n_removed"] == 0 and bytes(r["kept"]) == (r["text"] or "").encode() for r in got)


def test_next_text_is_empty_without_id(docs):
    got = spotsigs.with_next(docs, 4).collect()
    assert ids(got) == EVERY_ID
    assert {r["next_text"] for r in got if r["doc_id"] is None} == {""}
    assert {r["next_text"] for r in got if r["doc_id"] in (4, 9)} == {"", SECOND}
    assert ids(spotsigs.edit_resistance(docs).collect()) == EVERY_ID


def test_repeated_rows_hold_the_passage_and_unnamed_ones_never_match(docs, items):
    got = contamination.contamination_report(docs, items).collect()
    assert ids(got) == EVERY_ID
    assert {(r["doc_id"], r["n_hit"]) for r in got} == {(None, 0), (3, 40), (4, 0), (9, 0)}


def test_token_ids(spark, docs):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    folder = os.environ["TOKENIZER_DIR"]
    assert ids(word_bpe.encoded_digests(docs, os.path.join(folder, "byte_bpe_multi_50k.tiktoken")).collect()) == EVERY_ID
    path = scratch_path(spark, "unnamed-token-files")
    token_files.write_token_files(docs, path, os.path.join(folder, "byte_bpe_50k.json"))
    assert ids(token_files.read_token_files(spark, path).collect()) == EVERY_ID


def test_pipeline_stages(spark, docs, labels, items):
    folder = scratch_path(spark, "unnamed-tables")
    labels.write.parquet(f"{folder}/labels.parquet")
    items.write.parquet(f"{folder}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.schema.simpleString() == docs.schema.simpleString(), name
        assert None in {r["doc_id"] for r in out.collect()}, name
