"""Word collocations of each language, counted on a dictionary of text chunks.

Texts are parsed into chunks that begin and end where the words themselves say so: a window of
``OVERLAP`` words whose hash is a multiple of ``CHUNK_WORDS`` ends one chunk and begins the next.
Repeated text therefore gives repeated chunks, and only distinct chunks are kept, each with its
number of occurrences.  Phrases are counted inside the distinct chunks, weighted by that number.
Neighbouring chunks share a window, and a phrase belongs to the chunk in which it starts before
the closing window, so each occurrence counts once.

A phrase can't be more frequent than its parts.  Hashes of words, then pairs, then longer phrases
are counted first, and the frequent ones are marked in one bit table of fixed size.  Only marked
phrases are counted as texts.  The table never misses a frequent phrase; a wrong mark costs time only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pmcast.llm.arrays import LOWER, mix, span_hashes, word_spans
from pmcast.session import remove_own, run_path

LONGEST = 4
OVERLAP = LONGEST - 1
CHUNK_WORDS = 32
MIN_COUNT = 30
LIMIT = 2000
COVERED_PERCENT = 80

#: Texts are parsed, and counts are combined, in parts of about this size inside a task.
PART_BYTES = 1 << 20
PART_COUNTS = 1 << 22
PART_PHRASES = 1 << 20

TABLE_BITS = 1 << 27
BUCKET_BITS = 32_768  # bits in one bitmap of Spark's bitmap functions

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BREAK = np.zeros(256, dtype=bool)
_BREAK[[ord(c) for c in ".,;:!?\n\v\f\r"]] = True
_GAP = _BREAK.copy()
_GAP[[32, 9]] = True


def _parse(texts: pa.Array) -> tuple[list[bytes], list[int]]:
    """Chunks of all texts, one after another, and how many words start in each before its closing window.

    A chunk holds words with one space between them, or a line break where a phrase can't go on.
    The last chunk ends with a line break; all its words count.
    """
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts.cast(pa.binary())), b"\n")
    data = LOWER[np.frombuffer(joined[0].as_buffer(), dtype=np.uint8)]
    data = np.append(data, np.uint8(10))
    gap = _GAP[data]
    edges = np.flatnonzero(np.diff(np.concatenate([[True], gap]).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return [], []
    breaks = np.concatenate([[0], np.cumsum(_BREAK[data])])
    same = np.append(breaks[starts[1:]] == breaks[ends[:-1]], False)
    words = span_hashes(data, starts, ends)
    data[ends] = np.where(same, 32, 10)
    gap[ends] = False
    clean = data[~gap].tobytes()
    places = np.concatenate([[0], np.cumsum(ends - starts + 1)])

    windows = words[:-2] * _STEP + words[1:-1]
    windows = mix(windows * _STEP + words[2:])
    cuts = np.flatnonzero(windows % np.uint64(CHUNK_WORDS) == 0)
    cuts = np.concatenate([[0], cuts[cuts > 0]])
    closing = places[cuts[1:] + OVERLAP] - 1
    spans = zip(places[cuts].tolist(), closing.tolist() + [len(clean)], strict=True)
    return [clean[a:b] for a, b in spans], np.diff(np.append(cuts, len(words))).tolist()


def parse(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Distinct chunks of each language: lang, chunk (binary), words that count in it, times it occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch.column("lang").unique():
                texts = batch.filter(pc.equal(batch.column("lang"), lang)).column("text")
                sizes = np.cumsum(pc.binary_length(texts).to_numpy())
                first = 0
                while first < len(texts):
                    done = sizes[first - 1] if first else 0
                    end = max(first + 1, int(np.searchsorted(sizes, done + PART_BYTES)))
                    chunks, words = _parse(texts[first:end])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang.as_py()] * len(chunks), pa.string()), pa.array(chunks, pa.binary()), pa.array(words, pa.int64())],
                        ["lang", "chunk", "words"],
                    )
                    first = end

    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    chunks = texts.where("text is not null").mapInArrow(run, "lang string, chunk binary, words long")
    return chunks.groupBy("lang", "chunk", "words").agg(F.count(F.lit(1)).alias("times"))


class _Grams:
    """The phrases of a batch of chunks: their hashes by size, and what is needed to cut them out."""

    def __init__(self, batch: pa.RecordBatch):
        chunks = batch.column("chunk")
        _, offsets, data = chunks.buffers()
        at = np.frombuffer(offsets, dtype=np.int32)[chunks.offset : chunks.offset + len(chunks) + 1].astype(np.int64)
        self.data = np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]]
        at -= at[0]
        self.starts, self.ends, first = word_spans(self.data, at)
        self.row = np.repeat(np.arange(len(chunks)), np.diff(first))
        self.counted = np.arange(len(self.starts)) < (first[:-1] + batch.column("words").to_numpy())[self.row]
        self.times = batch.column("times").to_numpy()[self.row]
        self.words = span_hashes(self.data, self.starts, self.ends)
        self.tongue = batch.column("tongue").to_numpy().view(np.uint64)[self.row]
        # Whether a phrase can go on from a word to the next.
        self.goes_on = np.append(self.data, np.uint8(10))[self.ends] == 32
        self.goes_on[first[1:] - 1] = False

    def marked(self, table: np.ndarray, known: int, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Size, hashes and places of phrases whose parts of up to ``known`` words are marked in the table."""
        hashes = mix(self.words ^ self.tongue)
        places = np.arange(len(hashes))
        for size in range(1, longest + 1):
            yield size, hashes[places], places
            if size < longest:
                good = np.zeros(len(self.words) + 1, dtype=bool)
                good[places] = _is_marked(table, hashes[places]) if size <= known else True
                places = places[good[places] & good[places + 1] & self.goes_on[places + size - 1]]
                grown = np.zeros_like(hashes)
                grown[places] = mix(hashes[places] * _STEP + self.words[places + size])
                hashes = grown


def _is_marked(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes % np.uint64(TABLE_BITS)
    return (table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _combine(hashes: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes, the sum of their times, and the place of one of each."""
    order = np.argsort(hashes)
    hashes = hashes[order]
    first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(hashes) else np.zeros(0, dtype=int)
    return hashes[first], np.add.reduceat(times[order], first) if len(first) else times[:0], order[first]


def _count_hashes(chunks: DataFrame, sizes: range, sent: Broadcast) -> DataFrame:
    """Occurrences by hash of every phrase of these sizes; shorter ones are marked already."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def combined() -> tuple[np.ndarray, np.ndarray]:
            found = _combine(*(np.concatenate(part) for part in zip(*held, strict=True)))[:2]
            held.clear()
            return found

        def rows(found: tuple[np.ndarray, np.ndarray]) -> Iterator[pa.RecordBatch]:
            for a in range(0, len(found[0]), 1 << 16):
                part = slice(a, a + (1 << 16))
                yield pa.RecordBatch.from_arrays([pa.array(found[0][part].view(np.int64)), pa.array(found[1][part])], ["hash", "n"])

        waiting = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            grams = _Grams(batch)
            for size, hashes, places in grams.marked(sent.value, sizes[0] - 1, sizes[-1]):
                if size in sizes:
                    mine = grams.counted[places]
                    held.append((hashes[mine], grams.times[places[mine]]))
                    waiting += int(mine.sum())
            if waiting > PART_COUNTS:
                found = combined()
                waiting = len(found[0])
                if waiting > PART_COUNTS // 2:
                    yield from rows(found)
                    waiting = 0
                else:
                    held.append(found)
        if held:
            yield from rows(combined())

    return chunks.mapInArrow(run, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))


def _mark(table: np.ndarray, counts: DataFrame, least: int) -> np.ndarray:
    """The table with the frequent hashes marked as well.  Its fixed size bounds what reaches the driver."""
    place = counts.where(F.col("n") >= least).select((F.col("hash").bitwiseAND(F.lit(TABLE_BITS - 1))).alias("place"))
    buckets = place.groupBy(F.floor(F.col("place") / BUCKET_BITS).alias("bucket")).agg(
        F.bitmap_construct_agg(F.col("place") % BUCKET_BITS).alias("bits")
    )
    table = table.copy()
    for bucket, bits in buckets.collect():
        table[bucket * BUCKET_BITS // 8 : (bucket + 1) * BUCKET_BITS // 8] |= np.frombuffer(bits, dtype=np.uint8)
    return table


def _find_phrases(chunks: DataFrame, sent: Broadcast) -> DataFrame:
    """Every marked phrase with its occurrences, added up within each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, list] = {}

        def rows() -> Iterator[pa.RecordBatch]:
            found = list(seen.values())
            for a in range(0, len(found), 1 << 15):
                lang, phrase, size, n = zip(*found[a : a + (1 << 15)], strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(lang, pa.string()), pa.array(phrase, pa.binary()), pa.array(size, pa.int32()), pa.array(n, pa.int64())],
                    ["lang", "phrase", "size", "n"],
                )
            seen.clear()

        for batch in batches:
            if not batch.num_rows:
                continue
            grams = _Grams(batch)
            text, langs = grams.data.tobytes(), batch.column("lang").to_pylist()
            for size, hashes, places in grams.marked(sent.value, LONGEST, LONGEST):
                mine = grams.counted[places] & _is_marked(sent.value, hashes)
                places = places[mine]
                distinct, times, one = _combine(hashes[mine], grams.times[places])
                one = places[one]
                spans = zip(distinct.tolist(), times.tolist(), one.tolist(), strict=True)
                for key, n, i in spans:
                    known = seen.get(key)
                    if known is None:
                        seen[key] = [langs[grams.row[i]], text[grams.starts[i] : grams.ends[i + size - 1]], size, n]
                    else:
                        known[3] += n
            if len(seen) > PART_PHRASES:
                yield from rows()
        yield from rows()

    # A task passes on each of its phrases once, so as many tasks as cores pass on fewest, however many files there are.
    few = chunks.coalesce(chunks.sparkSession.sparkContext.defaultParallelism)
    return few.mapInArrow(run, "lang string, phrase binary, size int, n long")


def _count_phrases(chunks: DataFrame, sent: Broadcast) -> DataFrame:
    """Occurrences of every marked phrase, by its text."""
    found = _find_phrases(chunks, sent)
    return found.groupBy("lang", F.col("phrase").cast("string").alias("phrase"), "size").agg(F.sum("n").alias("n"))


def count_phrases(chunks: DataFrame, least: int = MIN_COUNT) -> DataFrame:
    """Every phrase of one to ``LONGEST`` words that occurs ``least`` times or more in its language.

    ``chunks`` is the result of :func:`parse`, best read from a written table, as it is read four times.
    Returns lang, phrase, size (its words) and n.
    """
    rows = chunks.select("*", F.xxhash64("lang").alias("tongue"))
    context = chunks.sparkSession.sparkContext
    table = np.zeros(TABLE_BITS // 8, dtype=np.uint8)
    for sizes in (range(1, 2), range(2, 3), range(3, LONGEST + 1)):
        table = _mark(table, _count_hashes(rows, sizes, context.broadcast(table)), least)
    return _count_phrases(rows, context.broadcast(table)).where(F.col("n") >= least)


def score_phrases(counts: DataFrame, totals: DataFrame, limit: int = LIMIT) -> DataFrame:
    """The most cohesive phrases of each language, from counts of phrases and ``totals`` (lang, n); see :func:`find_collocations`."""
    whole = "decimal(20,0)"
    phrases = counts.where("size > 1").withColumnRenamed("n", "a")
    words = F.split("phrase", " ")
    cuts = phrases.select("lang", "phrase", "a", words.alias("words"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.select(
        "lang", "phrase", "a", "cut",
        F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ").alias("first"),
        F.array_join(F.slice("words", F.col("cut") + 1, F.size("words") - F.col("cut")), " ").alias("rest"),
    )
    first = counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    rest = counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    share = F.expr(f"(2000000 * cast(a as {whole})) div (cast(l as {whole}) + cast(r as {whole}))")
    weakest = cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"]).groupBy("lang", "phrase", "a")
    scored = weakest.agg(F.min(F.struct(share.alias("score"), "cut", "l", "r")).alias("at"))

    # Of each phrase, the most frequent longer one that holds it.
    longer = phrases.where("size > 2").select("lang", "a", words.alias("words"), F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("part"))
    longer = longer.select("lang", "a", "words", "part", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("part") + 1)).alias("at"))
    inside = longer.groupBy("lang", F.array_join(F.slice("words", F.col("at"), F.col("part")), " ").alias("phrase")).agg(
        F.max("a").alias("most")
    )
    covered = F.expr(f"100 * cast(most as {whole}) >= {COVERED_PERCENT} * cast(a as {whole})")
    free = scored.join(inside, ["lang", "phrase"], "left").where(F.col("most").isNull() | ~covered)

    # Ranks within small parts first, so that no task orders all phrases of a language.
    order = [F.col("at.score").desc(), F.col("a").desc(), F.col("phrase")]
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(256))).orderBy(*order)
    best = free.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= limit)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= limit)
    return ranked.join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "at.l", "at.r", "n", F.col("at.score").alias("score")
    )


def find_collocations(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = MIN_COUNT, limit: int = LIMIT
) -> DataFrame:
    """The ``limit`` most cohesive phrases of two to ``LONGEST`` words of each language.

    ASCII capitals count as small letters; phrases don't cross ``.,;:!?`` or line breaks.  A phrase that
    occurs ``a`` times is cut where ``2000000 * a / (l + r)`` is least, with ``l`` and ``r`` the occurrences of
    its two parts; that is its score.  Left out are phrases rarer than ``least`` and those that occur mostly
    inside one longer phrase.  ``n`` is the number of all words of the language.

    Null texts hold no words, a null language is ``und``, repeated rows count each time, other columns
    are not read, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = run_path(spark, "phrases")
    parse(docs, text_col, lang_col).write.parquet(folder)
    chunks = spark.read.parquet(folder)
    counts = count_phrases(chunks, least).checkpoint()
    totals = chunks.groupBy("lang").agg(F.sum(F.col("words") * F.col("times")).alias("n")).checkpoint()
    remove_own(spark, folder)
    return score_phrases(counts, totals, limit)
