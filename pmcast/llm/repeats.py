"""Removal of passages that an earlier document already holds, by bucket-pointer refinement.

A byte goes if some string of ``SPAN`` bytes that covers it also starts in a document
with a smaller id.  Sorting all suffixes of a corpus is not needed for that:

1. Every string of ``SPAN`` bytes holds an *anchor*, the gram of ``GRAM`` bytes with
   the smallest hash in it, and equal strings hold equal anchors.  Anchors are put into
   buckets by gram, each with a hash of its surroundings, all bytes that a string
   around the anchor can reach.
2. An anchor whose surroundings occur in an earlier document needs no more work:
   all of them go.  Surroundings that differ but share a gram may still share a string.
3. For those alone the bytes are fetched and their suffixes sorted by bucket-pointer
   refinement: buckets of equal 8-byte grams are refined by the bucket identifiers at
   later offsets, and the new identifiers are used to refine again, until a bucket
   holds equal strings of ``SPAN`` bytes.

Each task keeps only the first of its documents for equal surroundings, so
a passage that most documents share costs one entry per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pmcast.llm.arrays import block_schema, by_block, chunks, from_blocks, mix, text_array

SPAN = 50
GRAM = 20
REACH = SPAN - GRAM
#: Bytes of text looked at together; arrays over them stay in the processor's cache.
CHUNK = 1 << 17
#: Buckets of fetched bytes for each bucket of anchors.
FINER = 16
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ASKED = np.uint64(1)


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on, as a number; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8 + SPAN, dtype=np.uint8)])
    return np.ndarray(len(padded) - 7, dtype="<u8", buffer=padded, strides=(1,)).astype(np.uint64)


def _slide(values: np.ndarray, pick: np.ufunc, width: int) -> np.ndarray:
    """``pick`` over the ``width`` values from every position on."""
    out, reach = values.copy(), 1
    while reach < width:
        step = min(reach, width - reach)
        out[:-step] = pick(out[:-step], out[step:])
        reach += step
    return out


class Anchors(NamedTuple):
    """Anchors of some texts: text index, gram hash, hash, start and end of the surroundings, place."""

    text: np.ndarray
    gram: np.ndarray
    around: np.ndarray
    start: np.ndarray
    end: np.ndarray
    place: np.ndarray


def anchors(data: np.ndarray, offsets: np.ndarray) -> Anchors:
    """Anchors of all strings of ``SPAN`` bytes in the texts; shorter texts have none."""
    n = len(data)
    eights = _eights(data)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    left = offsets[1:][text] - np.arange(n)
    grams = eights[:n] * _ODD
    for at in (8, GRAM - 8):
        grams = (grams ^ (grams >> np.uint64(29))) * _ODD + eights[at : at + n]
    grams = mix(grams)
    usable = np.where(left >= GRAM, grams, np.uint64(2**64 - 1))
    least = np.where(left >= SPAN, _slide(usable, np.minimum, REACH + 1), np.uint64(0))
    chosen = _slide(least[::-1], np.maximum, REACH + 1)[::-1] == grams
    place = np.flatnonzero(chosen & (left >= GRAM))
    text = text[place]
    start, end = np.maximum(place - REACH, offsets[text]), np.minimum(place + SPAN, offsets[text + 1])
    around = (end - start).astype(np.uint64) * _ODD + (place - start).astype(np.uint64)
    for at in range(0, SPAN + REACH, 8):
        around = (around ^ (around >> np.uint64(31))) * _ODD + eights[np.minimum(start + at, end - 8)]
    return Anchors(text, grams[place], mix(around) & ~_ASKED, start, end, place)


def _firsts(*keys: np.ndarray) -> np.ndarray:
    """Where sorted rows differ from the row before in any key."""
    new = np.ones(len(keys[0]), dtype=bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return new


def perhaps_repeated(hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may occur again; it is surely alone where this is false."""
    bits = max(8, int(len(hashes)).bit_length() + 2)
    slot = (hashes >> np.uint64(64 - bits)).astype(np.int64)
    order = np.arange(len(hashes), dtype=np.int32)
    last = np.zeros(1 << bits, dtype=np.int32)
    last[slot] = order
    shared = np.zeros(1 << bits, dtype=bool)
    shared[slot[last[slot] != order]] = True
    return shared[slot]


def split_known(around: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose surroundings no smaller document has, one for each, and rows whose surroundings one has."""
    again = perhaps_repeated(around)
    some = np.flatnonzero(again)
    some = some[np.lexsort((doc[some], around[some]))]
    some = some[_firsts(around[some], doc[some])] if some.size else some
    new = _firsts(around[some]) if some.size else np.zeros(0, dtype=bool)
    return np.concatenate([np.flatnonzero(~again), some[new]]), some[~new]


def refine(data: np.ndarray, depth: int) -> np.ndarray:
    """A bucket identifier for every position: equal if and only if the next ``depth`` bytes are.

    Strings that reach past the end are compared as if zeros followed.
    """
    n, reach = len(data), 16
    eights = _eights(data)
    grams = mix(eights[:n] * _ODD + mix(eights[8 : n + 8]))
    bucket = _buckets(grams, perhaps_repeated(grams))
    while reach < depth:
        step = min(reach, depth - reach)
        later = np.full(n, 2 * n, dtype=np.int64)
        later[: max(0, n - step)] = bucket[step:]
        # Buckets of one, numbered from n on, are done.
        bucket = _buckets(bucket * (2 * n + 1) + later, bucket < n)
        reach += step
    return bucket


def _buckets(keys: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Numbers for equal keys: below the number of keys if several have it, above if one does."""
    out = np.arange(len(keys)) + len(keys)
    some = np.flatnonzero(shared)
    some = some[np.argsort(keys[some])]
    if some.size:
        new = _firsts(keys[some])
        number = np.cumsum(new) - 1
        several = np.bincount(number)[number] > 1
        out[some[several]] = number[several]
    return out


def _send(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Anchors of each batch, one row of arrays per bucket; known ones travel along for their documents."""
    for batch in batches:
        ids, parts = batch.column("doc_id").to_numpy(), []
        for first, _, data, offsets in chunks(text_array(batch, "text"), CHUNK):
            found = anchors(data, offsets)
            parts.append((found.gram, found.around, ids[first + found.text]))
        if not parts:
            continue
        gram, around, doc = (np.concatenate(p) for p in zip(*parts, strict=True))
        fresh, known = split_known(around, doc)
        bucket = (gram % np.uint64(buckets)).astype(np.int64)
        fresh = fresh[np.lexsort((doc[fresh], bucket[fresh]))]
        known = known[np.lexsort((doc[known], doc[known] % buckets))]
        cut = np.searchsorted(bucket[fresh], np.arange(buckets + 1))
        cut_known = np.searchsorted(doc[known] % buckets, np.arange(buckets + 1))
        rows = []
        for b in range(buckets):
            f, k = fresh[cut[b] : cut[b + 1]], known[cut_known[b] : cut_known[b + 1]]
            if f.size or k.size:
                short = (gram[f] >> np.uint64(32)).astype(np.uint32)
                rows.append((b, short.tobytes(), around[f].tobytes(), *_pack(doc[f]), around[k].tobytes(), *_pack(doc[k])))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], _SENT)


def _pack(doc: np.ndarray) -> tuple[bytes, bytes]:
    """Sorted ids as distinct ones and their counts."""
    ids, counts = np.unique(doc, return_counts=True)
    return ids.tobytes(), counts.astype(np.uint32).tobytes()


_SENT = ["bucket", "gram", "around", "doc", "times", "known_around", "known_doc", "known_times"]


def _join(batches: list[pa.RecordBatch], column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(x.as_py() for b in batches for x in b.column(column)), dtype=kind)


def _per_document(batches: Iterator[pa.RecordBatch], values: int) -> Iterator[pa.RecordBatch]:
    """One row per document with its values, interleaved, as bytes."""
    doc, *values = from_blocks(batches, *["<u8"] * values)
    order = np.argsort(doc, kind="stable")
    doc = doc[order]
    table = np.stack([v[order] for v in values], axis=1)
    starts = np.flatnonzero(_firsts(doc)) if len(doc) else np.zeros(0, dtype=int)
    ends = np.append(starts[1:], len(doc))
    for at in range(0, len(starts), 20_000):
        some = slice(at, at + 20_000)
        notes = [table[s:e].tobytes() for s, e in zip(starts[some], ends[some], strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(doc[starts[some]]), pa.array(notes, pa.binary())], ["doc_id", "notes"])


def _sort_anchors(batches: Iterator[pa.RecordBatch], blocks: int) -> Iterator[pa.RecordBatch]:
    """Per document: hashes of surroundings that go, and marked ones whose bytes are asked for."""
    held = list(batches)
    gram, around = _join(held, "gram", np.uint32), _join(held, "around", np.uint64)
    doc = np.repeat(_join(held, "doc", np.int64), _join(held, "times", np.uint32))
    gone_around = _join(held, "known_around", np.uint64)
    gone_doc = np.repeat(_join(held, "known_doc", np.int64), _join(held, "known_times", np.uint32))
    first, known = split_known(around, doc)
    first = first[perhaps_repeated(gram[first].astype(np.uint64) << np.uint64(32))]
    first = first[np.argsort(gram[first])]
    asked = first
    if first.size:
        new = _firsts(gram[first])
        starts = np.flatnonzero(new)
        least, most = np.minimum.reduceat(doc[first], starts), np.maximum.reduceat(doc[first], starts)
        asked = first[(least < most)[np.cumsum(new) - 1]]
    yield by_block(
        np.concatenate([doc[known], gone_doc, doc[asked]]),
        blocks,
        np.concatenate([around[known], gone_around, around[asked] | _ASKED]),
    )


def _noted(batch: pa.RecordBatch, column: str, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Row index and values of all notes in a batch."""
    rows, values = [], []
    for i, notes in enumerate(batch.column(column).to_pylist()):
        if notes:
            values.append(np.frombuffer(notes, dtype=np.uint64).reshape(-1, width))
            rows.append(np.full(len(values[-1]), i))
    if not rows:
        return np.zeros(0, dtype=np.int64), np.zeros((0, width), dtype=np.uint64)
    return np.concatenate(rows), np.concatenate(values)


def _key(row: np.ndarray, around: np.ndarray) -> np.ndarray:
    return mix(around + row.astype(np.uint64) * _ODD)


def _fetch(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """The bytes around the anchors that were asked for, by gram."""
    for batch in batches:
        row, notes = _noted(batch, "notes", 1)
        wanted = (notes[:, 0] & _ASKED).astype(bool)
        row, keys = row[wanted], _key(row[wanted], notes[wanted, 0] & ~_ASKED)
        ids = batch.column("doc_id")
        for first, end, data, offsets in chunks(text_array(batch, "text"), CHUNK):
            a, b = np.searchsorted(row, (first, end))
            if a == b:
                continue
            found = anchors(data, offsets)
            key = _key(first + found.text, found.around)
            at = np.flatnonzero(np.isin(key, keys[a:b]))
            at = at[np.unique(key[at], return_index=True)[1]]
            if at.size:
                raw = data.tobytes()
                pieces = [raw[s:e] for s, e in zip(found.start[at].tolist(), found.end[at].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array((found.gram[at] % np.uint64(buckets)).astype(np.int64)),
                        ids.take(pa.array(first + found.text[at])),
                        pa.array(found.around[at].view(np.int64)),
                        pa.array(pieces, pa.binary()),
                    ],
                    ["bucket", "doc_id", "around", "piece"],
                )


def _sort_suffixes(batches: Iterator[pa.RecordBatch], blocks: int) -> Iterator[pa.RecordBatch]:
    """Per document: surroundings and a bit for each string in them that an earlier document holds.

    One bucket of grams is sorted at a time, whatever number of them a task gets.
    """
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    table = pa.Table.from_batches(held)
    order = np.argsort(table.column("bucket").to_numpy(), kind="stable")
    bucket = table.column("bucket").to_numpy()[order]
    starts = np.flatnonzero(_firsts(bucket))
    found = [_shared_strings(table.take(pa.array(order[s:e]))) for s, e in zip(starts, np.append(starts[1:], len(order)), strict=True)]
    doc, around, bits = (np.concatenate(column) for column in zip(*found, strict=True))
    yield by_block(doc, blocks, around, bits)


def _shared_strings(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    doc, around = table.column("doc_id").to_numpy(), table.column("around").to_numpy().view(np.uint64)
    pieces = table.column("piece").to_pylist()
    size = np.array([len(p) for p in pieces])
    start = np.cumsum(size) - size
    bucket = refine(np.frombuffer(b"".join(pieces), dtype=np.uint8), SPAN)
    strings = np.maximum(size - SPAN + 1, 0)
    piece = np.repeat(np.arange(len(pieces)), strings)
    shift = np.arange(len(piece)) - np.repeat(np.cumsum(strings) - strings, strings)
    bucket = bucket[start[piece] + shift]
    several = np.flatnonzero(bucket < size.sum())
    bucket, piece, shift = bucket[several], piece[several], shift[several]
    least = np.full(int(bucket.max(initial=0)) + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, bucket, doc[piece])
    earlier = least[bucket] < doc[piece]
    bits = np.zeros(len(pieces), dtype=np.uint64)
    np.bitwise_or.at(bits, piece[earlier], np.uint64(1) << shift[earlier].astype(np.uint64))
    hit = bits > 0
    return doc[hit], around[hit], bits[hit]


def _cover(size: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    change = np.bincount(start, minlength=size + 1) - np.bincount(end, minlength=size + 1)
    return np.cumsum(change[:size]) > 0


def _remove(batches: Iterator[pa.RecordBatch], with_text: bool, keep: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row, notes = _noted(batch, "notes", 1)
        gone = (notes[:, 0] & _ASKED) == 0
        row, gone = row[gone], _key(row[gone], notes[gone, 0])
        part_row, strings = _noted(batch, "strings", 2)
        part = _key(part_row, strings[:, 0])
        rows = []
        for first, end, data, offsets in chunks(text_array(batch, "text"), CHUNK):
            (a, b), (c, d) = np.searchsorted(row, (first, end)), np.searchsorted(part_row, (first, end))
            starts = ends = [np.zeros(0, dtype=np.int64)]
            if a < b or c < d:
                found = anchors(data, offsets)
                key = _key(first + found.text, found.around)
                whole = np.isin(key, gone[a:b])
                starts, ends = [found.start[whole]], [found.end[whole]]
            if c < d:
                order = c + np.argsort(part[c:d])
                at = np.minimum(np.searchsorted(part[order], key), d - c - 1)
                some = np.flatnonzero(part[order][at] == key)
                bits = strings[order[at[some]], 1]
                for shift in range(REACH + 1):
                    hit = some[(bits >> np.uint64(shift) & np.uint64(1)) == 1]
                    starts.append(found.start[hit] + shift)
                    ends.append(found.start[hit] + shift + SPAN)
            removed = _cover(len(data), np.concatenate(starts), np.concatenate(ends))
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                out = removed[a:b]
                runs = int(out[0]) + int((out[1:] & ~out[:-1]).sum()) if b > a else 0
                kept = data[a:b][~out].tobytes()
                rows.append((b - a, int(out.sum()), runs, hashlib.sha256(kept).hexdigest(), *[kept.decode(errors="ignore")] * with_text))
        columns = list(zip(*rows, strict=True)) or [()] * (4 + with_text)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *map(batch.column, keep), *[pa.array(c, t) for c, t in zip(columns, [*[pa.int64()] * 3, *[pa.string()] * 2], strict=False)]],
            ["doc_id", *keep, "n_bytes", "n_removed", "n_spans", "kept_sha256", *["kept_text"] * with_text],
        )


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", with_text: bool = False, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Per document: bytes, removed bytes, removed runs and the SHA-256 of the bytes kept.

    Texts are compared as UTF-8 bytes, as given, not as left by other removals; a null text is
    empty.  Overlapping strings count.  ``with_text`` adds the text kept, without characters
    of which only some bytes are left; ``keep`` names columns of ``docs`` to carry along.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kept = [f"_kept{i}" for i in range(len(keep))]
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), *[F.col(c).alias(k) for c, k in zip(keep, kept, strict=True)]
    )
    known = texts.where("doc_id is not null")

    sent = known.mapInArrow(
        lambda batches: _send(batches, buckets),
        "bucket long, " + ", ".join(f"{name} binary" for name in _SENT[1:]),
    )

    def per_document(found: DataFrame, values: int) -> DataFrame:
        return found.repartition(buckets, "block").mapInArrow(lambda b: _per_document(b, values), "doc_id long, notes binary")

    noted = sent.repartition(buckets, "bucket").mapInArrow(lambda b: _sort_anchors(b, buckets), block_schema(1))
    notes = per_document(noted, 1)
    # Both joins read texts alike, so that Spark shuffles them once for the two.
    fetched = texts.join(notes, "doc_id", "left").mapInArrow(
        lambda batches: _fetch(batches, FINER * buckets), "bucket long, doc_id long, around long, piece binary"
    )
    shared = fetched.repartition(buckets, "bucket").mapInArrow(lambda b: _sort_suffixes(b, buckets), block_schema(2))
    strings = per_document(shared, 2).withColumnRenamed("notes", "strings")
    carried = "".join(f", {f.name} {f.dataType.simpleString()}" for f in texts.schema[2:])
    schema = f"doc_id long{carried}, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept_text string" * with_text
    return (
        texts.join(notes, "doc_id", "left")
        .join(strings, "doc_id", "left")
        .mapInArrow(lambda batches: _remove(batches, with_text, kept), schema)
        .withColumnsRenamed(dict(zip(kept, keep, strict=True)))
    )
