"""Words of a batch of texts as 64-bit hashes, computed on whole Arrow buffers with numpy.

A word is a run of digits, ASCII letters (case ignored) and non-ASCII characters. Texts are
never cut; a null or wordless text has no words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_FOLD = np.zeros(256, np.uint8)
_FOLD[48:58] = np.arange(48, 58)
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_RUN_BYTES = 1 << 22


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    out = np.full(max(n, 1), _BASE, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def word_hashes(texts: pa.Array, fold: np.ndarray = _FOLD) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, first)``: the words of text ``i`` are ``hashes[first[i]:first[i + 1]]``.

    ``fold`` gives the value that each byte counts as; bytes of value 0 separate words. Words are
    hashed in runs of a few megabytes, so that long texts need little more room than they take up.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + n + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data is not None else np.empty(0, np.uint8)
    ends = ends - ends[0]
    inside = (fold != 0)[raw]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    borders = ends[:-1][ends[:-1] < len(raw)]
    opens[borders] = inside[borders]
    starts = np.flatnonzero(opens)
    hashes = np.empty(len(starts), np.uint64)
    runs = np.unique(np.searchsorted(starts, np.arange(0, len(raw) + _RUN_BYTES, _RUN_BYTES)))
    for a, b in zip(runs[:-1], runs[1:]):
        begin, end = starts[a], starts[b] if b < len(starts) else len(raw)
        at = np.flatnonzero(inside[begin:end])
        word = np.searchsorted(at, starts[a:b] - begin)
        lengths = np.diff(np.append(word, len(at)))
        place = np.arange(len(at)) - np.repeat(word, lengths)
        terms = fold[raw[begin:end][at]].astype(np.uint64) * powers(int(lengths.max()))[place]
        hashes[a:b] = mix(np.add.reduceat(terms, word) + lengths.astype(np.uint64))
    return hashes, np.searchsorted(starts, ends)


def shingle_hashes(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words and the text of each.

    A text with fewer words, but not none, has one shingle of all its words.
    """
    words = np.diff(first)
    count = np.where(words > 0, np.maximum(words - size + 1, 1), 0)
    text = np.repeat(np.arange(len(words)), count)
    begin = np.cumsum(count) - count
    at = first[:-1][text] + np.arange(len(text)) - begin[text]
    end = first[1:][text]
    total = np.zeros(len(text), np.uint64)
    for k, factor in enumerate(powers(size + 1)[1:]):
        inside = at + k < end
        total += np.where(inside, hashes[np.where(inside, at + k, 0)], np.uint64(0)) * factor
    return mix(total), text
