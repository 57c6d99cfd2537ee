import hashlib
import os

import pytest

from haze.llm import word_bpe
from tests.llm.test_token_files import EVERY_CHARACTER, ODD


@pytest.fixture(scope="module")
def ranks_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_ids_equal_those_of_each_text_encoded_alone(spark, ranks_file):
    import tiktoken

    ranks = word_bpe.read_ranks(ranks_file)
    whole = tiktoken.Encoding("whole", pat_str=word_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = dict(enumerate(ODD * 2 + EVERY_CHARACTER))
    docs = spark.createDataFrame([(i, t, i) for i, t in texts.items()], "doc_id long, text string, ids long")
    got = {r["doc_id"]: r for r in word_bpe.encoded_digests(docs.repartition(5), ranks_file).collect()}
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        ids = whole.encode_ordinary(text or "")
        assert got[i]["n_tokens"] == len(ids)
        assert got[i]["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert got[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


def test_empty_table(spark, ranks_file):
    assert word_bpe.encoded_digests(spark.createDataFrame([], "doc_id long, text string"), ranks_file).collect() == []
