"""Words of whole texts as numpy arrays, for functions that run on Arrow batches inside tasks.

A word is a run of bytes other than separators (by default ASCII white space: 0x20, 0x09-0x0D),
with A-Z lower-cased.
Words are represented by 64-bit hashes computed for a whole slice of texts at once; a slice holds
a bounded number of bytes (or one text), so memory does not depend on how many rows a batch has.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18

_STEP = np.uint64(0x9E3779B97F4A7C15)


def byte_codes(separators: bytes) -> np.ndarray:
    """A 64-bit code for each byte of a word, the same for both cases of A-Z; 0 for separators."""
    codes = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    codes[65:91] = codes[97:123]
    codes[list(separators)] = 0
    return codes


SPACED = byte_codes(bytes([0x20, *range(0x09, 0x0E)]))
#: Only ASCII letters, digits and non-ASCII characters belong to words.
ALNUM = byte_codes(bytes(b for b in range(128) if not chr(b).isalnum()))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (the splitmix finaliser)."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


@dataclass
class Words:
    """Word hashes of consecutive texts: those of text i are ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray


def _bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def words(texts: pa.Array, codes: np.ndarray = SPACED) -> Words:
    """Hashes of all words of the texts; a null text has none. ``codes``: what belongs to a word."""
    if not len(texts):
        return Words(np.zeros(0, np.uint64), np.zeros(1, np.int64))
    data, offsets = _bytes_and_offsets(texts)
    inside = (codes != 0)[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = offsets[:-1][offsets[:-1] < len(data)]
    first[begins] = inside[begins]
    starts = np.flatnonzero(first)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), bounds)
    lengths = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    with np.errstate(over="ignore"):
        powers = np.multiply.accumulate(np.full(int(lengths.max()), _STEP))
        coded = codes[data[starts[0] :]] * powers[place]
        return Words(mix(np.add.reduceat(coded, starts - starts[0])), bounds)


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold at most ``limit`` bytes, or one row."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends, start = np.cumsum(sizes), 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def ngrams(found: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(text number, hash) of every run of n words; a shorter text with words is one run."""
    count = np.diff(found.bounds)
    with np.errstate(over="ignore"):
        if len(found.hashes) >= n:
            total = np.zeros(len(found.hashes) - n + 1, np.uint64)
            for i in range(n):
                total = total * _STEP + found.hashes[i : len(found.hashes) - n + 1 + i]
        else:
            total = np.zeros(0, np.uint64)
        text = np.repeat(np.arange(len(count)), np.maximum(count - n + 1, 0))
        at = np.arange(len(text)) - np.repeat(np.cumsum(np.maximum(count - n + 1, 0)), np.maximum(count - n + 1, 0))
        at += np.repeat(found.bounds[1:] - n + 1, np.maximum(count - n + 1, 0))
        runs = mix(total[at]) if len(at) else np.zeros(0, np.uint64)
        short = np.flatnonzero((count > 0) & (count < n))
        whole = np.zeros(len(short), np.uint64)
        for k, i in enumerate(short):
            h = np.uint64(count[i])
            for w in found.hashes[found.bounds[i] : found.bounds[i + 1]]:
                h = h * _STEP + w
            whole[k] = h
    if len(short):
        text, runs = np.concatenate([text, short]), np.concatenate([runs, mix(whole)])
    return text, runs
