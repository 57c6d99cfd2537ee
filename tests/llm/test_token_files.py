import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import regex

from haze.llm.pretokens import char_classes, split
from haze.llm.token_files import WordIds, read_token_files, write_token_files
from haze.session import scratch_path

PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
ODD = ["", None, " ", "'s", "'", "it's we'll they've I'm 'tis ''s !'s 's's 'rest 'r", "a  b   c\n\nd \n e\t",
       "<|endoftext|> x", "Ünïcödé ñ 漢字 １２ ½ é", "a b   c", "x" * 5000, "\x00\x1c a", "'ll", "a'", "'l l"]

# All code points, each between letters and after a digit, in texts of moderate length.
EVERY_CHARACTER = ["".join(f"a{chr(c)}b1{chr(c)} " for c in range(i, i + 4096) if not 0xD800 <= c < 0xE000)
                   for i in range(0, 0x110000, 4096)]


def test_split_equals_the_pattern():
    draw = random.Random(1)
    texts = ODD + ["".join(draw.choices("ab s'tlvermd1 \n\t!é", k=draw.randrange(40))) for _ in range(3000)]
    classes = char_classes(lambda kind, text: "".join(regex.findall(kind, text)))
    words, counts = split(pa.array(texts, pa.string()), classes)
    words, at = words.to_pylist(), 0
    for text, n in zip(texts, counts, strict=True):
        assert [w.decode() for w in words[at:at + n]] == PATTERN.findall(text or ""), text
        at += n


@pytest.fixture(scope="module")
def tokenizer_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_files_give_back_every_document(spark, tokenizer_file):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    rows = [(i * 3, t, "more") for i, t in enumerate(ODD)]
    path = scratch_path(spark, "token-files-test")
    write_token_files(spark.createDataFrame(rows[::-1], "doc_id long, text string, ids string").repartition(3), path,
                      tokenizer_file)
    got, before = sorted(read_token_files(spark, path).collect()), 0
    assert [r["doc_id"] for r in got] == [r[0] for r in rows]
    for (_, text, _), r in zip(rows, got, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids
        assert (r["start"], r["n_tokens"]) == (before, len(ids))
        before += len(ids)
    one = read_token_files(spark, path, [12]).collect()
    assert [r["doc_id"] for r in one] == [12] and zlib.crc32(one[0]["ids"]) == zlib.crc32(got[4]["ids"])


def test_every_character_and_added_token_as_the_library_encodes_it(tokenizer_file):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    added = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    texts = [*EVERY_CHARACTER, *(f"a {t}b  {t}{t}" for t in added), None, "a"]
    ids, counts = WordIds(tokenizer.to_str()).encode(pa.array(texts, pa.string()))
    want = [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert counts.tolist() == list(map(len, want)) and ids.tolist() == [i for w in want for i in w]


def test_single_documents_beside_rows_without_id(spark, tokenizer_file):
    path = scratch_path(spark, "token-files-test")
    docs = spark.createDataFrame([(None, "x"), (3, "a b"), (5, "c")], "doc_id long, text string").coalesce(1)
    write_token_files(docs, path, tokenizer_file)
    assert [r["doc_id"] for r in read_token_files(spark, path, [3]).collect()] == [3]


def test_empty_table(spark, tokenizer_file):
    path = scratch_path(spark, "token-files-test")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, tokenizer_file)
    assert read_token_files(spark, path).collect() == []
