import random

import numpy as np
import pytest

from haze.llm import repeats
from haze.llm.repeats import WIDTH, remove_repeats
from haze.llm.suffix_sort import repeated


def test_sorted_suffixes_equal_a_dictionary_of_windows():
    draw = np.random.default_rng(1)
    text = draw.integers(97, 99, 3000).astype(np.uint8)
    for _ in range(12):
        a, b, n = *draw.integers(0, 2500, 2), draw.integers(90, 400)
        text[b:b + n] = text[a:a + n][:len(text[b:b + n])]
    suffixes = draw.permutation(len(text) - 100)
    age = draw.integers(0, 2000, len(suffixes))
    oldest = {}
    for s, a in zip(suffixes, age, strict=True):
        w = text[s:s + 100].tobytes()
        oldest[w] = min(a, oldest.get(w, a))
    want = [a > oldest[text[s:s + 100].tobytes()] for s, a in zip(suffixes, age, strict=True)]
    assert any(want) and repeated(text, suffixes, age, 100).tolist() == want


def brute(rows):
    seen, out = {}, {}
    for doc, text in sorted({(d, t or "") for d, t in rows}):
        raw = text.encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - WIDTH + 1):
            if seen.setdefault(raw[i:i + WIDTH], (doc, i)) != (doc, i):
                gone[i:i + WIDTH] = b"\1" * WIDTH
        kept = bytes(b for b, g in zip(raw, gone, strict=True) if not g)
        out[doc] = kept, len(raw), sum(gone), len(bytes(gone).replace(b"\0", b" ").split())
    return out


@pytest.mark.parametrize("crowded", [None, 2])
def test_kept_bytes_equal_search_of_every_window(spark, monkeypatch, crowded):
    if crowded:  # few runs already make a mark crowded
        monkeypatch.setattr(repeats, "CROWDED_RUNS", crowded)
        monkeypatch.setattr(repeats, "HELD_RUNS", 5)
    draw = random.Random(5)
    text = lambda n: " ".join(draw.choice(["wört", "of", "the", "stone", "river", "bend", "q"]) + str(draw.randrange(30)) for _ in range(n))
    passages = [text(n) for n in (12, 20, 25, 80)]
    rows = [(i * 7 % 101, text(draw.randrange(40)) + draw.choice(passages)[draw.randrange(9):] + text(draw.randrange(30)))
            for i in range(60)]
    rows += [(200, rows[3][1]), (201, rows[3][1]), (202, "For " * 300), (203, "x" * 1000), (204, "seven77" * 90), (205, "For " * 99),
             (206, None), (207, ""), (208, "a" * 99), (209, "a" * 99), (210, "b" * 100), (211, "b" * 100), (212, "last"), (212, "last")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, removed string").repartition(5)
    got = remove_repeats(docs).collect()
    want = brute(rows)
    assert len(got) == len(rows)
    for r in got:
        assert (bytes(r["kept"]), r["n_bytes"], r["n_removed"], r["n_spans"]) == want[r["doc_id"]], r["doc_id"]
    assert remove_repeats(docs.limit(0)).collect() == []
