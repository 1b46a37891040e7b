"""Fingerprints of words and word n-grams, computed column-wise.

A batch of texts is one long run of UTF-8 bytes, so word boundaries, word
fingerprints and n-gram fingerprints come from a handful of numpy passes over
that run instead of a Python loop over words. Fingerprints have 64 bits and are
the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: White space: the space and tab to carriage return.
SPACES = b"\t\n\x0b\x0c\r "
#: Texts are worked through in runs of about this many bytes, which bounds the
#: memory of a task whatever the batch size; a longer text makes its own run.
RUN_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C1B  # odd, so that it has an inverse modulo 2**64


def runs(batch: pa.RecordBatch, text: str = "text", run_bytes: int = RUN_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts hold about run_bytes bytes each."""
    if not batch.num_rows:
        return
    lengths = np.diff(text_bytes(batch.column(batch.schema.get_field_index(text)))[1])
    run = np.cumsum(lengths) // run_bytes
    starts = np.flatnonzero(np.diff(run, prepend=-1))
    for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
        yield batch.slice(int(start), int(end - start))
    # Python workers outlive their tasks: what this one has freed must not stay with them.
    pa.default_memory_pool().release_unused()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and where each text starts; null reads as empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    held = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return held, at - at[0]


@lru_cache(maxsize=1)
def _byte_codes() -> np.ndarray:
    """A random 64-bit code for each byte; A-Z share the codes of a-z."""
    codes = np.random.default_rng(20).integers(0, 2**64, 256, dtype=np.uint64)
    codes[65:91] = codes[97:123]
    return codes


_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        inverse = pow(_BASE, -1, 2**64)
        made = [np.full(n, x, np.uint64) for x in (_BASE, inverse)]
        for x in made:
            x[0] = 1
            np.multiply.accumulate(x, out=x)
        _powers = (made[0], made[1])
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(fingerprint of every word in reading order, words before each text).

    Words are runs without white space; A-Z count as a-z. The second array has
    one entry more than there are texts.
    """
    data, at = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    solid = np.ones(256, bool)
    solid[list(SPACES)] = False
    inside = solid[data]
    first = np.zeros(len(data) + 1, bool)
    first[at] = True  # a text starts a new word even without white space before it
    begins = np.flatnonzero(inside & (first[:-1] | ~np.concatenate(([False], inside[:-1]))))
    ends = np.flatnonzero(inside & (first[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    powers, inverses = _powers_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_codes()[data] * powers[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[begins]) * inverses[begins]), np.searchsorted(begins, at)


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Per text the sorted distinct fingerprints of its n-word shingles.

    A text of fewer than n words has its whole word sequence as one shingle; a
    text without words (or null) has none.
    """
    words, at = word_hashes(texts)
    rolled = np.zeros(len(words), np.uint64)
    for k in range(min(n, len(words))):
        rolled[: len(words) - k] += words[k:] * np.uint64(2 * k * 0x5851F42D4C957F2D + 1 & 2**64 - 1)
    rolled = mix(rolled)
    sets = []
    for start, end in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
        if end - start >= n:
            found = np.sort(rolled[start : end - n + 1])
            sets.append(found[np.concatenate(([True], found[1:] != found[:-1]))])
        elif end > start:
            weights = np.arange(1, end - start + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)
            sets.append(mix((words[start:end] * (weights | np.uint64(1))).sum(dtype=np.uint64, keepdims=True)))
        else:
            sets.append(rolled[:0])
    return sets
