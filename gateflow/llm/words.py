"""Whole-batch word splitting and hashing for code that runs inside Spark tasks.

A batch of texts becomes one flat array of 64-bit word hashes plus the offsets
of each text in it.  Each distinct word of a batch is hashed once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the splitmix64 finaliser)."""
    x = x + _MIX[0]
    x = (x ^ (x >> np.uint64(30))) * _MIX[1]
    x = (x ^ (x >> np.uint64(27))) * _MIX[2]
    return x ^ (x >> np.uint64(31))


def text_slices(texts: pa.Array, chars: int = 4_000_000) -> Iterator[tuple[int, int]]:
    """(start, length) of runs of texts with about `chars` characters each, so that memory stays bounded."""
    ends = np.cumsum(pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + chars)))
        yield at, to - at
        at = to


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lower-case A-Z and split at ASCII white space: (flat words, offsets per text).

    A null text has no words.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    flat, offsets = lists.flatten(), np.asarray(lists.offsets, dtype=np.int64)
    offsets = offsets - offsets[0]
    filled = np.asarray(pc.not_equal(flat, ""))  # white space at either end leaves an empty word
    kept = np.concatenate([[0], np.cumsum(filled)])
    return flat.filter(pa.array(filled)), kept[offsets]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word as uint64, offsets per text)."""
    flat, offsets = split_words(texts)
    coded = flat.dictionary_encode()
    if len(coded) == 0:
        return np.zeros(0, dtype=np.uint64), offsets
    hashes = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    return hashes[coded.indices.to_numpy()], offsets


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's n-word shingles.

    A text of fewer than n words has one shingle, its whole word sequence; a
    text without words has none.
    """
    words, offsets = word_hashes(texts)
    rolled = np.zeros(len(words), dtype=np.uint64)
    for k in range(n):
        rolled[:len(words) - k] = mix(rolled[:len(words) - k] ^ words[k:])
    found = []
    for start, end in zip(offsets[:-1], offsets[1:]):
        if end - start >= n:
            found.append(np.unique(rolled[start:end - n + 1]))
        elif end > start:
            whole = np.uint64(end - start)
            for w in words[start:end]:
                whole = mix(np.array([whole ^ w]))[0]
            found.append(np.array([whole], dtype=np.uint64))
        else:
            found.append(np.zeros(0, dtype=np.uint64))
    return found
