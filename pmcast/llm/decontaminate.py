"""Documents that hold benchmark items, found by SimHash over item-sized windows of words.

A window as long as an item is a candidate if it holds enough of the shingles of
items of that length; one with fewer cannot reach the similarity asked for.  Its
SimHash is looked up in an index of eight blocks of eight bits: fingerprints within
``RADIUS`` bits of an item agree with it up to two bits in some block, and
the index has all such blocks.  What it returns is verified by the exact similarity of
shingle counts, the sum of the smaller counts over that of the larger ones.

``RADIUS`` is wide enough for windows at a similarity of 0.8: those differ in
about 10 bits on average, with a deviation of 3.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pmcast.llm.arrays import chunks, mix, text_array, word_hashes

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
RADIUS = 20
BLOCKS = 8
#: Benchmark text that one pass over the documents looks for; longer benchmarks take several passes.
PASS_BYTES = 8_000_000


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words."""
    if len(words) < width:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for k in range(width):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[k : len(words) - width + 1 + k]
    return mix(out)


def simhashes(windows: np.ndarray) -> np.ndarray:
    """Fingerprint of each row of shingle hashes: the bits set in more than half of them."""
    bits = np.unpackbits(windows.astype("<u8").view(np.uint8).reshape(*windows.shape, 8), axis=2, bitorder="little")
    return np.packbits(2 * bits.sum(axis=1, dtype=np.int64) > windows.shape[1], axis=1, bitorder="little").view("<u8").ravel()


class BlockIndex:
    """Fingerprints by the values of their blocks, each entered under all values within reach."""

    def __init__(self, prints: np.ndarray, radius: int = RADIUS):
        self.prints, self.radius = prints, radius
        flips = [sum(1 << b for b in bits) for n in range(radius // BLOCKS + 1) for bits in combinations(range(64 // BLOCKS), n)]
        entries = defaultdict(set)
        for i, value in enumerate(prints.tolist()):
            for block in range(BLOCKS):
                part = value >> (8 * block) & 255
                for flip in flips:
                    entries[block, part ^ flip].add(i)
        self.entries = dict(entries)

    def within(self, value: int) -> list[int]:
        """Index of every fingerprint within the radius of ``value``."""
        near = set().union(*(self.entries.get((b, value >> (8 * b) & 255), ()) for b in range(BLOCKS)))
        return [i for i in sorted(near) if (int(self.prints[i]) ^ value).bit_count() <= self.radius]


class SizedItems:
    """Benchmark items of one length in words."""

    def __init__(self, ids: list[int], grams: np.ndarray, min_similarity: float):
        self.ids = ids
        self.known = np.unique(grams)
        self.counts = [Counter(g.tolist()) for g in grams]
        self.index = BlockIndex(simhashes(grams))
        self.width = grams.shape[1]
        self.needed = int(np.ceil(2 * self.width * min_similarity / (1 + min_similarity) - 1e-9))


def similarity(a: Counter, b: Counter) -> float:
    shared = (a & b).total()
    return shared / (a.total() + b.total() - shared)


class ItemFinder:
    """Finds items in documents given as word hashes."""

    def __init__(self, items: list[tuple[int, str]], width: int = SHINGLE_WORDS, min_similarity: float = MIN_SIMILARITY):
        self.min_similarity = min_similarity
        by_size = defaultdict(list)
        for item_id, text in items:
            data = np.frombuffer((text or "").encode(), dtype=np.uint8)
            words, _ = word_hashes(data, np.array([0, len(data)]))
            if len(words):
                by_size[len(words)].append((item_id, words))
        self.sizes: dict[int, list[SizedItems]] = defaultdict(list)
        for size, same in by_size.items():
            used = min(width, size)
            grams = np.stack([shingles(w, used) for _, w in same])
            self.sizes[used].append(SizedItems([i for i, _ in same], grams, min_similarity))
        self.maybe = {}
        for used, groups in self.sizes.items():
            table = np.zeros(1 << 20, dtype=bool)
            for g in groups:
                table[g.known & np.uint64((1 << 20) - 1)] = True
            self.maybe[used] = table

    def find(self, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, float, int, int]]:
        """Text index, item id, similarity, first word and number of words, for the best window of each item."""
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        for used, groups in self.sizes.items():
            grams = shingles(words, used)
            hits = np.flatnonzero(self.maybe[used][grams & np.uint64((1 << 20) - 1)])
            for group in groups if hits.size else ():
                own = hits[np.isin(grams[hits], group.known)]
                if own.size < group.needed and group.needed > 1 and group.width <= own.size:
                    continue
                starts = np.unique(own[:, None] - np.arange(group.width - group.needed + 1)[None, :])
                text = np.searchsorted(first, starts, side="right") - 1
                fits = (starts >= 0) & (starts + group.width + used - 1 <= first[np.minimum(text + 1, len(first) - 1)])
                starts, text = starts[fits], text[fits]
                held = np.searchsorted(own, starts + group.width) - np.searchsorted(own, starts)
                starts, text = starts[held >= group.needed], text[held >= group.needed]
                for at in range(0, len(starts), 2000):
                    windows = grams[starts[at : at + 2000, None] + np.arange(group.width)]
                    for start, doc, window, value in zip(
                        starts[at:].tolist(), text[at:].tolist(), windows, simhashes(windows).tolist(), strict=False
                    ):
                        for i in group.index.within(value):
                            score = similarity(Counter(window.tolist()), group.counts[i])
                            key = doc, group.ids[i]
                            if score >= self.min_similarity and score > best.get(key, (0.0,))[0]:
                                best[key] = score, start - int(first[doc]), group.width + used - 1
        for (doc, item), found in best.items():
            yield doc, item, *found


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    width: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Pairs of document and benchmark item it holds, with the best window's similarity and place.

    Words are compared in lower case (ASCII).  Items of fewer than ``width`` words
    are one shingle.  Null and empty texts or items match nothing; repeated items are each reported.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    names = ["doc_id", "item_id", "similarity", "first_word", "n_words"]

    def search(wanted: Broadcast) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = ItemFinder(wanted.value, width, min_similarity)
            for batch in batches:
                ids = batch.column("doc_id").to_pylist()
                for start, _, data, offsets in chunks(text_array(batch, "text")):
                    found = [(ids[start + doc], *rest) for doc, *rest in finder.find(*word_hashes(data, offsets))]
                    if found:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], names)

        return rows.mapInArrow(run, "doc_id long, item_id long, similarity double, first_word long, n_words long")

    return reduce(DataFrame.union, map(search, _passes(benchmark, item_id_col, item_text_col)))


def _passes(benchmark: DataFrame, id_col: str, text_col: str) -> list[Broadcast]:
    """The benchmark in parts of bounded size, each for one pass over the documents."""
    items = benchmark.select(F.col(id_col).cast("long").alias("item_id"), F.col(text_col).alias("text"))
    items = items.where("item_id is not null and text is not null").distinct()
    passes = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES + 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    sent = benchmark.sparkSession.sparkContext.broadcast
    return [sent([tuple(r) for r in items.where(part == block).collect()]) for block in range(passes)]


def without_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    width: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, as ``contaminated`` finds them, with all their columns."""
    place = docs.columns.index(text_col)

    def drop(rows: DataFrame, wanted: Broadcast) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = ItemFinder(wanted.value, width, min_similarity)
            for batch in batches:
                clean = np.ones(batch.num_rows, dtype=bool)
                for start, _, data, offsets in chunks(text_array(batch, place)):
                    clean[[start + doc for doc, *_ in finder.find(*word_hashes(data, offsets))]] = False
                yield batch.filter(pa.array(clean))

        return rows.mapInArrow(run, rows.schema)

    return reduce(drop, _passes(benchmark, item_id_col, item_text_col), docs)
