"""Text columns of Arrow batches as numpy arrays, for work inside Spark tasks.

A batch's texts lie in one buffer of UTF-8 bytes.  ``chunks`` hands them out a
few at a time, so that arrays over all bytes stay small however large a batch is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

#: ASCII capitals to small letters, all other bytes to themselves.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: The bytes that separate words: space and 9 to 13.
BLANK = np.zeros(256, dtype=bool)
BLANK[[32, 9, 10, 11, 12, 13]] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _grow(n: int) -> None:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, 2 * CHUNK_BYTES)
        for name, base in (("_powers", _BASE), ("_inverses", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            globals()[name] = np.cumprod(steps)


def text_array(batch: pa.RecordBatch, column: str | int) -> pa.Array:
    """The column with nulls as empty texts."""
    values = batch.column(column)
    return values.fill_null("") if values.null_count else values


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First row, end row, their bytes, and the offset of each text in those bytes (one more than texts).

    A text is never divided: one above ``size`` comes alone.
    """
    if not len(texts):
        return
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(at, at[first] + size, side="right")) - 1)
        yield first, end, data[at[first] : at[end]], at[first : end + 1] - at[first]
        first = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of each text's first word (one more than texts)."""
    inside = ~BLANK[data]
    edge = np.ones(len(data) + 1, dtype=bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[offsets] = True
    edges = np.flatnonzero(edge)
    starts, ends = edges[:-1], edges[1:]
    real = inside[starts] if len(data) else np.zeros(0, dtype=bool)
    starts, ends = starts[real], ends[real]
    return starts, ends, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned longs over all others."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x7FB5D329728EA185)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of bytes; it depends on the bytes alone, not on their place."""
    _grow(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _inverses[starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word with ASCII capitals lowered, and the index of each text's first word."""
    starts, ends, first = word_spans(data, offsets)
    return span_hashes(LOWER[data], starts, ends), first


def per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the values of each text, given the index of its first value."""
    sums = np.concatenate([np.zeros(1, dtype=values.dtype), np.cumsum(values)])
    return sums[first[1:]] - sums[first[:-1]]


def by_block(ids: np.ndarray, blocks: int, *values: np.ndarray) -> pa.RecordBatch:
    """Values of many documents as one row of byte arrays per block of document ids.

    A task's findings for a block travel together, so rows don't multiply with tasks and documents.
    """
    block = ids % blocks
    order = np.lexsort((ids, block))
    cut = np.searchsorted(block[order], np.arange(blocks + 1))
    rows = [(b, *[v[order[cut[b] : cut[b + 1]]].tobytes() for v in (ids, *values)]) for b in range(blocks) if cut[b + 1] > cut[b]]
    names = ["block", *map(str, range(len(values) + 1))]
    columns = zip(*rows, strict=True) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if k else pa.int64()) for k, c in enumerate(columns)], names)


def block_schema(values: int) -> str:
    """Schema of ``by_block`` rows."""
    return "block long, " + ", ".join(f"`{k}` binary" for k in range(values + 1))


def from_blocks(batches: Iterator[pa.RecordBatch], *kinds: str) -> list[np.ndarray]:
    """Ids and values of all ``by_block`` rows a task got; ``kinds`` are the values' types."""
    held = list(batches)
    return [np.frombuffer(b"".join(x.as_py() for b in held for x in b.column(str(k))), dtype=t) for k, t in enumerate(("<i8", *kinds))]
