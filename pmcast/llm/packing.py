"""Packing tokenized documents into training sequences of fixed length by best-two-fit.

A sequence is filled greedily from the largest piece down.  Then its smallest piece
is replaced by two unpacked pieces, if a pair fits the gap this leaves more tightly.

Only a piece's length matters for this, and there are at most ``capacity`` lengths.
So the sequences are planned on counts by length: the plan lists patterns, each with
the number of sequences made by it, which gives the same sequences as packing piece
by piece.  The plan is bounded by the number of lengths, not by the corpus, and every
piece finds its place from its length and its rank among pieces of that length.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CAPACITY = 2048
END_ID = 0
RANK_GROUPS = 64

#: How byte-level tokenizers of this family split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


def load_encoder(ranks_path: str):
    """Function from a text to its ids, from a file of byte-pair ranks in base 64."""
    import tiktoken

    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    coder = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
    return lambda text: coder.encode(text, allowed_special="all") if END_OF_TEXT in text else coder.encode_ordinary(text)


def pieces(
    docs: DataFrame,
    ranks_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = CAPACITY,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize whole texts, end each with ``END_ID`` and cut those above ``capacity``.

    Only the first piece of a cut document may be shorter than ``capacity``.  A null
    text counts as empty and gives one piece, the end token.  ``with_ids`` adds the ids.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(ranks_path)
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = np.array([*encode(text.as_py() or ""), END_ID], dtype="<u4").tobytes()
                total = len(ids) // 4
                ends = range((total - 1) % capacity + 1, total + 1, capacity)
                for piece, end in enumerate(ends):
                    start = max(0, end - capacity) if piece else 0
                    part = ids[4 * start : 4 * end]
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(part), *[np.frombuffer(part, "<i4")] * with_ids))
                if with_ids and len(rows) > 1000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), *[pa.list_(pa.int32())] * with_ids]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(cut, schema)


def plan(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Patterns of lengths and the number of sequences made by each, for ``counts[length]`` pieces.

    ``len(counts) - 1`` is the capacity.  A pattern is used for as long as the pieces
    it needs last, so there are few more patterns than lengths.
    """
    left = counts.astype(np.int64).copy()
    capacity = len(left) - 1
    patterns = []
    while (there := np.flatnonzero(left)).size:
        used: dict[int, int] = {}
        gap, filled = capacity, []
        while gap:
            at = np.searchsorted(there, gap, side="right") - 1
            while at >= 0 and left[there[at]] <= used.get(int(there[at]), 0):
                at -= 1
            if at < 0:
                break
            length = int(there[at])
            filled.append(length)
            used[length] = used.get(length, 0) + 1
            gap -= length
        if gap and len(filled) > 1:
            smallest = filled[-1]
            room = gap + smallest
            free = there[[left[x] > used.get(int(x), 0) for x in there]]
            free = free[free < room]
            if free.size:
                best = free[np.clip(np.searchsorted(free, room - free, side="right") - 1, 0, None)]
                twice = np.array([left[x] - used.get(int(x), 0) > 1 for x in free])
                total = np.where((best + free <= room) & ((best != free) | twice), best + free, 0)
                if total.max() > smallest:
                    i = int(total.argmax())
                    filled[-1:] = sorted((int(free[i]), int(best[i])), reverse=True)
        lengths, times = np.unique(filled, return_counts=True)
        repeats = int((left[lengths] // times).min())
        left[lengths] -= repeats * times
        patterns.append((sorted(filled, reverse=True), repeats))
    return patterns


def places(patterns: list[tuple[list[int], int]], capacity: int) -> dict[str, np.ndarray]:
    """The plan as runs of ranks: pieces of one length, from a first rank on, and where they go."""
    taken = np.zeros(capacity + 1, dtype=np.int64)
    runs, sequence = [], 0
    for filled, repeats in patterns:
        lengths, first, times = np.unique(np.array(filled)[::-1], return_index=True, return_counts=True)
        offsets = np.concatenate([[0], np.cumsum(filled)])
        for length, at, n in zip(lengths, first, times, strict=True):
            runs.append((length, taken[length], n, sequence, offsets[len(filled) - at - n]))
            taken[length] += n * repeats
        sequence += repeats
    table = np.array(sorted(runs), dtype=np.int64).reshape(-1, 5).T
    return dict(zip(("length", "rank", "times", "sequence", "offset"), table, strict=True))


def pack(cut: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Sequence and offset for every row of ``cut``, which needs doc_id, piece and length.

    ``cut`` is read twice, so pass a table that is cheap to read, such as a checkpoint.
    Ranks among equal lengths are counted in ``RANK_GROUPS`` groups by document, so no
    length gathers in one task.  The driver gets one count per length and group.
    """
    grouped = cut.withColumn("_group", F.pmod(F.xxhash64("doc_id"), F.lit(RANK_GROUPS)).cast("int"))
    held = np.zeros((capacity + 1, RANK_GROUPS), dtype=np.int64)
    for row in grouped.groupBy("length", "_group").count().collect():
        held[row["length"], row["_group"]] = row["count"]
    before = np.cumsum(held, axis=1) - held
    runs = places(plan(held.sum(axis=1)), capacity)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Runs of a length are sorted by rank; one key over both finds a piece's run.
        wide = int(held.sum()) + 1
        keys = runs["length"] * wide + runs["rank"]
        for rows in batches:
            length = rows["length"].to_numpy()
            rank = before[length, rows["_group"]] + rows["_rank"].to_numpy() - 1
            run = np.searchsorted(keys, length * wide + rank, side="right") - 1
            copy = rank - runs["rank"][run]
            times = runs["times"][run]
            rows["sequence_id"] = runs["sequence"][run] + copy // times
            rows["offset"] = runs["offset"][run] + copy % times * length
            yield rows.drop(columns=["_group", "_rank"])

    ranked = grouped.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("length", "_group").orderBy("doc_id", "piece"))
    )
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in cut.schema)
    return ranked.mapInPandas(place, f"{fields}, sequence_id long, offset long")
