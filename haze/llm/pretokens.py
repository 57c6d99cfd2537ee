"""Splitting text into the words that byte-level BPE encodes one by one.

The split is that of the public pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

worked out for a whole Arrow batch at once from the class of each character,
which is many times faster than a regular expression per text.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from haze.llm.tables import utf8_parts

OTHER, LETTER, NUMBER, SPACE = range(4)


def char_classes(find: Callable[[str, str], str]) -> np.ndarray:
    """The class of every code point as a tokenizer library sees it.

    Libraries follow different versions of Unicode, so the library itself is
    asked: ``find(kind, text)`` gives the characters of ``text`` that its
    expression ``kind`` matches.
    """
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, sys.maxunicode + 1))))
    table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for number, kind in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        table[np.frombuffer(find(kind, every).encode("utf-32-le"), np.uint32)] = number
    return table


def _word_starts(chars: np.ndarray, text_starts: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Flags the characters at which a word begins. ``text_starts``: first character of each text."""
    n = len(chars)
    kind = classes[chars]
    edge = np.zeros(n + 1, bool)
    edge[text_starts] = edge[n] = True
    start = edge[:n].copy()
    start[1:] |= kind[1:] != kind[:-1]
    # The last white-space character before a visible one: a blank joins the
    # word after it, any other stands alone.
    blank = kind == SPACE
    last = np.flatnonzero(blank[:-1] & ~blank[1:] & ~edge[1:n])
    start[last] = True
    start[last[chars[last] == ord(" ")] + 1] = False
    # Contractions: an apostrophe that begins a word takes the ending after it.
    quote = np.flatnonzero((chars == ord("'")) & start)
    quote = quote[~edge[quote + 1]]
    one = chars[quote + 1]
    two = np.where(edge[np.minimum(quote + 2, n)], 0, chars[np.minimum(quote + 2, n - 1)])
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = np.zeros(len(quote), bool)
    for a, b in ("re", "ve", "ll"):
        long |= (one == ord(a)) & (two == ord(b))
    for hit, size in ((quote[short], 2), (quote[long], 3)):
        start[hit + 1] = False
        after = hit + size
        start[after[after < n]] = True
    return start


def split(texts: pa.Array, classes: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All words of all texts, in order, as a binary array, and each text's number of words.

    ``classes`` comes from char_classes.
    """
    data, offsets = utf8_parts(texts)
    if not len(data):
        return pa.array([], pa.binary()), np.zeros(len(texts), np.int64)
    raw = np.frombuffer(data, np.uint8)
    chars = np.frombuffer(bytes(data).decode("utf-8").encode("utf-32-le"), np.uint32)
    byte_of = np.flatnonzero((raw & 0xC0) != 0x80).astype(np.int32)
    text_starts = np.searchsorted(byte_of, offsets[:-1][np.diff(offsets) > 0])
    begins = byte_of[_word_starts(chars, text_starts, classes)]
    words = pa.Array.from_buffers(pa.binary(), len(begins), [
        None, pa.py_buffer(np.append(begins, np.int32(len(raw)))), pa.py_buffer(data)])
    return words, np.diff(np.searchsorted(begins, offsets))


def ragged_take(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray, picks: np.ndarray) -> np.ndarray:
    """Concatenates ``flat[starts[i]:starts[i] + sizes[i]]`` over the indexes in ``picks``."""
    size = sizes[picks].astype(np.int64)
    ends = np.cumsum(size)
    if not len(ends) or not ends[-1]:
        return flat[:0]
    shift = np.repeat(starts[picks] - (ends - size), size)
    shift += np.arange(ends[-1])
    return flat[shift]
