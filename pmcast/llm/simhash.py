"""Near-duplicate documents by SimHash, linked by a range join on segment bit counts.

A fingerprint's 64 bits form 32 segments of two bits.  The count of set bits per
segment maps it to a point; the Manhattan distance of two points is at most the
number of differing bits.  Points are joined on a grid: if two fingerprints differ
in at most four bits, one half of their 32 counts lies within distance two, so the
two share a cell when each enters the cells within distance one of its own, for either half.
The bits of fingerprints that meet in a cell are then compared exactly.

Crowded cells are split by blocks of bits: of five blocks, two fingerprints that differ in at most
four bits share one.  Cells that many fingerprints must enter are split before the shuffle,
others that turn out crowded where they are compared.

Copies with one fingerprint are linked beforehand.  A cell gives a tree of
links, not all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pmcast.llm.components import components

SHINGLE_WORDS = 4
SEED = 42
MAX_BITS = 4
#: Fingerprints of one group that are compared with each other at a time.
BLOCK = 1024
#: A cell is split before the shuffle if random fingerprints would crowd it beyond this.
CELL_ROWS = 1 << 14
#: Cells with more fingerprints are split where they are compared.
SPLIT_ROWS = 32
#: Every fifth bit, from each of the first five on.
COMBS = np.array([sum(1 << bit for bit in range(first, 64, 5)) for first in range(5)], dtype=np.uint64)
_EVEN = np.uint64(0x5555555555555555)


def text_fingerprints(texts: list[bytes], width: int = SHINGLE_WORDS) -> np.ndarray:
    """Fingerprints of UTF-8 texts: a bit is set if more than half of the shingles' hashes have it.

    ASCII capitals are lowered, words are runs without ASCII white space, and shingles
    count as often as they occur.  A text of fewer words is one shingle; one without words gives 0.
    """
    from xxhash import xxh64_intdigest

    hashes: list[int] = []
    first = [0]
    for text in texts:
        words = text.lower().split()
        line = b" ".join(words)
        ends = list(accumulate(map(len, words), lambda a, b: a + b + 1))
        if len(ends) > width:
            starts = [0, *[e + 1 for e in ends[: len(ends) - width]]]
            hashes += [xxh64_intdigest(line[s:e], SEED) for s, e in zip(starts, ends[width - 1 :], strict=True)]
        elif words:
            hashes.append(xxh64_intdigest(line, SEED))
        first.append(len(hashes))
    out = np.zeros(len(texts), dtype=np.uint64)
    at = np.array(first)
    full = np.flatnonzero(at[1:] > at[:-1])
    if full.size:
        bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts = np.add.reduceat(bits, at[full], axis=0, dtype=np.int64)
        set_bits = 2 * counts > (at[full + 1] - at[full])[:, None]
        out[full] = np.packbits(set_bits, axis=1, bitorder="little").view("<u8").ravel()
    return out


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a long) of every document's whole text; a null text is empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, prints, size = batch.column("text").cast(pa.large_binary()), [], 0
            group: list[bytes] = []
            for text in texts:
                group.append(text.as_py() or b"")
                size += len(group[-1])
                if size > 1 << 20:
                    prints.append(text_fingerprints(group, width))
                    group, size = [], 0
            prints.append(text_fingerprints(group, width))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.concatenate(prints).view(np.int64))], ["doc_id", "fingerprint"]
            )

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def cells(prints: np.ndarray, rows: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Grid cells that each fingerprint enters, and the fingerprint's index for each cell.

    ``rows`` is the number of fingerprints in all.  Of random ones, a share of
    (33 - k) * 2**(k - 32) enters a cell with k counts of one; cells too crowded by that are split
    in five by 13 bits in a row, and each fingerprint enters one part of each split.
    """
    points = (prints & _EVEN) + ((prints >> np.uint64(1)) & _EVEN)
    keys, owners = [], []
    everyone = np.arange(len(prints))
    for half in (0, 1):
        own = (points >> np.uint64(32 * half)) & np.uint64(0xFFFFFFFF)
        tag = np.uint64(half << 32)
        keys.append(own | tag)
        owners.append(everyone)
        for place in range(0, 32, 2):
            unit = np.uint64(1 << place)
            count = (own >> np.uint64(place)) & np.uint64(3)
            for fits, moved in ((count < 2, own + unit), (count > 0, own - unit)):
                keys.append(moved[fits] | tag)
                owners.append(everyone[fits])
    key, owner = np.concatenate(keys), np.concatenate(owners)
    ones = np.bitwise_count(key & _EVEN & np.uint64(0xFFFFFFFF)).astype(np.int64)
    crowded = rows * (33 - ones) * 2.0 ** (ones - 32) > CELL_ROWS
    if not crowded.any():
        return key, owner
    split, held = key[crowded], owner[crowded]
    keys, owners = [key[~crowded]], [owner[~crowded]]
    for block in range(5):
        bits = (prints[held] >> np.uint64(13 * block)) & np.uint64(0x1FFF)
        keys.append(split | np.uint64((block + 1) << 33) | bits << np.uint64(36))
        owners.append(held)
    return np.concatenate(keys), np.concatenate(owners)


def close_pairs(cell: np.ndarray, prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of rows, sorted by cell, that share a cell and differ in at most ``max_bits`` bits.

    Crowded cells are divided by every fifth bit, from each of the first five on; a pair can come several times.
    """
    size = np.diff(group_edges(cell))
    crowded = np.repeat(size, size) > SPLIT_ROWS
    few, many = np.flatnonzero(~crowded), np.flatnonzero(crowded)
    for i, j in pairs_in_groups(group_edges(cell[few]), prints[few], max_bits):
        yield few[i], few[j]
    for comb in COMBS if many.size else ():
        rows = many[np.lexsort((prints[many] & comb, cell[many]))]
        for i, j in pairs_in_groups(group_edges(cell[rows], prints[rows] & comb), prints[rows], max_bits):
            yield rows[i], rows[j]


def group_edges(*keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts, and the end of the last one."""
    if not len(keys[0]):
        return np.zeros(1, dtype=np.int64)
    return np.flatnonzero(np.concatenate([[True], np.logical_or.reduce([k[1:] != k[:-1] for k in keys]), [True]]))


def pairs_in_groups(edges: np.ndarray, prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs within each group that differ in at most ``max_bits`` bits.

    Rows are compared at growing distance, as long as any group is that large; large groups block by block.
    """
    size = np.diff(edges)
    last = np.repeat(edges[1:], size)
    rows = np.flatnonzero(np.repeat(size, size) <= BLOCK)
    for step in range(1, BLOCK):
        rows = rows[rows + step < last[rows]]
        if not rows.size:
            break
        near = np.bitwise_count(prints[rows] ^ prints[rows + step]) <= max_bits
        yield rows[near], rows[near] + step
    for start, end in zip(edges[:-1][size > BLOCK], edges[1:][size > BLOCK], strict=True):
        for a in range(start, end, BLOCK):
            for b in range(a, end, BLOCK):
                left, right = prints[a : min(a + BLOCK, end)], prints[b : min(b + BLOCK, end)]
                i, j = np.nonzero(np.bitwise_count(left[:, None] ^ right[None, :]) <= max_bits)
                yield i + a, j + b


def forest(links: Iterator[tuple[np.ndarray, np.ndarray]], ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For linked rows: their ids and the smallest id they reach, where that is another."""
    names, label = np.unique(ids, return_inverse=True)
    root = np.arange(len(names))
    for i, j in links:
        a, b = label[i], label[j]
        while True:
            low = np.minimum(root[a], root[b])
            apart = (root[a] != low) | (root[b] != low)
            if not apart.any():
                break
            a, b, low = a[apart], b[apart], low[apart]
            for side in (a, b):
                np.minimum.at(root, root[side], low)
                np.minimum.at(root, side, low)
            while (root[root] != root).any():
                root = root[root]
    moved = np.flatnonzero(root != np.arange(len(names)))
    return names[moved], names[root[moved]]


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between ids of distinct fingerprints that join all those within ``max_bits`` bits.

    ``distinct`` has one id per fingerprint.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the grid reaches {MAX_BITS} bits at most")

    total = distinct.count()

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 4000):
                part = batch.slice(start, 4000)
                prints = part.column("fingerprint").to_numpy()
                cell, owner = cells(prints.view(np.uint64), total)
                ids = part.column("id").to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cell.view(np.int64)), pa.array(prints[owner]), pa.array(ids[owner])], ["cell", "fingerprint", "id"]
                )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = [b for b in batches if b.num_rows]
        if table:
            cell, prints, ids = (np.concatenate([b.column(k).to_numpy() for b in table]) for k in range(3))
            order = np.argsort(cell, kind="stable")
            a, b = forest(close_pairs(cell[order], prints[order].view(np.uint64), max_bits), ids[order])
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return (
        distinct.mapInArrow(enter, "cell long, fingerprint long, id long")
        .repartition("cell")
        .mapInArrow(compare, "a long, b long")
    )


def group_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Fingerprint and component of every row; a component is named by its smallest id.

    Documents within ``max_bits`` differing bits are linked, and links carry on.  Texts
    without words all have fingerprint 0 and are linked like any others.  Ids may be null or
    repeated: only fingerprints link rows, and a component without any id has a null name.
    """
    prints = fingerprints(docs, id_col, text_col, width).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).checkpoint()
    found = components(near_links(distinct.select("fingerprint", F.col("fingerprint").alias("id")), max_bits))
    rooted = distinct.join(found.withColumnRenamed("id", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("root")
    )
    names = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(names, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
