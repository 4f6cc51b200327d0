"""Word positions and hashes of whole Arrow batches of texts, computed with numpy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once, which bounds a task's memory. A longer text is handled alone.
SLICE_BYTES = 2 << 20

_FACTOR = 0x9E3779B97F4A7C15
_powers = {}

#: By byte value: is it part of a word? Words are runs of anything but space and \t to \r.
SPACED = np.ones(256, bool)
SPACED[[32, *range(9, 14)]] = False
#: Words are runs of letters and digits; every byte beyond ASCII counts as a letter.
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


@dataclass
class Words:
    """Words of some texts in a row: byte ``starts`` and ``ends`` in ``data``; text i has words first[i] to first[i + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit codes over all bits, one to one."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(factor: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """factor**i and its inverse modulo 2**64 for i < n."""
    if factor not in _powers or len(_powers[factor][0]) < n:
        n = max(n, SLICE_BYTES + 1)
        up, down = (np.full(n, f, np.uint64) for f in (factor, pow(factor, -1, 1 << 64)))
        up[0] = down[0] = 1
        _powers[factor] = np.cumprod(up), np.cumprod(down)
    return _powers[factor]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, factor: int = _FACTOR) -> np.ndarray:
    """Rabin-Karp hash modulo 2**64 of values[start:end] for each range, from prefix sums."""
    up, down = _power_table(factor, len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values.astype(np.uint64) * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch between rows so that each part holds about ``limit`` bytes of text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:], strict=False):
        if b > a:
            yield batch.slice(a, b - a)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row and the offset of each text; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None and data.size else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def find_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray = SPACED) -> Words:
    """Words of each text; no word reaches from one text into the next."""
    inside = table[data]
    after = np.zeros(len(data) + 1, bool)  # a word goes on from the byte before
    after[1:-1] = inside[:-1] & inside[1:]
    after[offsets] = False
    starts = np.flatnonzero(inside & ~after[:-1])
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))
