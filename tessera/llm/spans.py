"""NumPy helpers over UTF-8 bytes: find runs of bytes and hash them in bulk.

Texts of an Arrow column are joined into blocks of bounded size, so that a
task's memory follows the block (or the longest single text), never the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers: dict[int, np.ndarray] = {}


def utf8(column: pa.Array) -> list[bytes]:
    """The texts as bytes; null becomes an empty text."""
    return [b if b is not None else b"" for b in column.cast(pa.binary()).to_pylist()]


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1024) -> Iterator[pa.RecordBatch]:
    """The batches cut into pieces of at most ``rows`` rows, to bound what is
    made from one piece."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def blocks(texts: list[bytes], size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Index ranges of consecutive texts holding about ``size`` bytes; a longer
    text is a range of its own."""
    first = total = 0
    for i, text in enumerate(texts):
        if i > first and total + len(text) > size:
            yield first, i
            first, total = i, 0
        total += len(text)
    if first < len(texts):
        yield first, len(texts)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry mask that is true inside the given inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


def runs(data: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every maximal run of bytes of the class ``inside``."""
    mask = np.zeros(len(data) + 2, dtype=np.int8)
    mask[1:-1] = inside[data]
    edges = np.flatnonzero(np.diff(mask))
    return edges[::2], edges[1::2]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power(base: np.uint64, n: int) -> np.ndarray:
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        have = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        if n <= 4 * BLOCK_BYTES:
            _powers[int(base)] = have
    return have[:n]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, equal for equal bytes anywhere.

    One running sum of byte * base^position serves all spans; multiplying by
    the inverse power of the start removes the position."""
    n = len(data)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power(_BASE, n), out=total[1:])
    return mix((total[ends] - total[starts]) * _power(_INVERSE, n + 1)[starts])


def window_hashes(h: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive values of ``h``, in order."""
    if len(h) < n:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(len(h) - n + 1, dtype=np.uint64)
    for j in range(n):
        out = out * _BASE + h[j:len(h) - n + 1 + j]
    return mix(out)


def set_aside(df, *names: str):
    """The table with columns of these names (any letter case) renamed, and a
    dictionary that renames them back."""
    taken = {n.lower() for n in names}
    back = {f"_input_{i}": c for i, c in enumerate(df.columns) if c.lower() in taken}
    return df.withColumnsRenamed({c: held for held, c in back.items()}), back


def without(df, *names: str):
    """Drop input columns that a result column replaces (any letter case)."""
    taken = {n.lower() for n in names}
    return df.drop(*[c for c in df.columns if c.lower() in taken])
