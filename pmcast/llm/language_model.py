"""Log-likelihood of whole documents under a gated recurrent word model.

The model is a GRU trained in numpy by truncated backpropagation through time.  Its
output is factored: first the word's class, then the word within the class.  Classes go
by a word's last two bytes.  Frequent words have an output of their own; the rest of a class
shares one, multiplied by a word's share among them, so every word has a probability:

    P(word | past) = P(class | past) * P(output | class, past) * (count + 1) / (rest tokens + rest words + 1)

The dictionary and a first network come from a sample of passages.  The network then learns from
every training document: in each round all tasks start from the same weights, learn from their own
documents, and the weights are averaged by the tokens behind them.  All counts are exact and cover
every training document: dictionary words are counted where the text is read, all others are
brought together by hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import copy
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pmcast.llm.arrays import LOWER, block_schema, by_block, chunks, from_blocks, per_text, span_hashes, text_array, word_spans

#: Documents in the sample that gives the dictionary, about, and characters taken of each.
SAMPLE_DOCUMENTS = 3000
SAMPLE_CHARS = 20_000
#: Sample tokens that the first network learns from, before it learns from the whole corpus.
FIRST_TOKENS = 600_000
#: Each training document is learned from in one of the rounds.
ROUNDS = 3
#: Tokens that a task holds and learns from at a time.
TASK_TOKENS = 1 << 20
TASK_STREAMS = 256
TASK_RATE = 0.004
#: Weights travel in so many parts, so that they are averaged in as many tasks.
WEIGHT_PARTS = 32
HIDDEN = 32
CLASSES = 48
OUTPUT_WORDS = 1000
DICTIONARY_WORDS = 65_536
WINDOW = 32
STREAMS = 128
_SLOT_BITS = 20
END_CLASS = 0


class Vocabulary(NamedTuple):
    """Dictionary by hash, and which of its words have outputs of their own.

    ``slots`` finds a word's dictionary index by the top bits of its hash.  ``member`` is the output
    column of each word, or -1; classes own the columns from ``edges`` on, the last one for their rest.
    """

    hashes: np.ndarray
    slots: np.ndarray
    kinds: np.ndarray
    member: np.ndarray
    edges: np.ndarray
    class_of_ending: np.ndarray


class Tokens(NamedTuple):
    """Words of some texts: dictionary index or -1, class, hash, and the index of each text's first word."""

    index: np.ndarray
    kind: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def _endings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    last = data[ends - 1].astype(np.int64)
    return last * 256 + np.where(ends - starts > 1, data[np.maximum(ends - 2, 0)], 0)


def read_tokens(vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray) -> Tokens:
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets)
    hashes = span_hashes(data, starts, ends)
    index = vocabulary.slots[hashes >> np.uint64(64 - _SLOT_BITS)]
    index = np.where(vocabulary.hashes[index] == hashes, index, -1)
    return Tokens(index, vocabulary.class_of_ending[_endings(data, starts, ends)], hashes, first)


def build_vocabulary(texts: list[str]) -> Vocabulary:
    """Dictionary, outputs and classes from sample texts, most frequent first."""
    data = LOWER[np.frombuffer("\n".join(texts).encode(), dtype=np.uint8)]
    starts, ends, _ = word_spans(data, np.array([0, len(data)]))
    endings, times = np.unique(_endings(data, starts, ends), return_counts=True)
    class_of_ending = np.full(1 << 16, END_CLASS + 1, dtype=np.int16)
    common = endings[np.argsort(-times, kind="stable")][: CLASSES - 2]
    class_of_ending[common] = np.arange(len(common)) + 2
    hashes, at, times = np.unique(span_hashes(data, starts, ends), return_index=True, return_counts=True)
    order = np.argsort(-times, kind="stable")[:DICTIONARY_WORDS]
    # Of words that share a slot the most frequent stays; the others are treated as rare words.
    _, kept = np.unique(hashes[order] >> np.uint64(64 - _SLOT_BITS), return_index=True)
    order = order[np.sort(kept)]
    slots = np.zeros(1 << _SLOT_BITS, dtype=np.int32)
    slots[hashes[order] >> np.uint64(64 - _SLOT_BITS)] = np.arange(len(order))
    kinds = np.zeros(max(1, len(order)), dtype=np.int64)
    kinds[: len(order)] = class_of_ending[_endings(data, starts[at[order]], ends[at[order]])]
    member = np.full(max(1, len(order)), -1, dtype=np.int64)
    edges = [0, 1]
    for kind in range(1, CLASSES):
        own = np.flatnonzero(kinds[:OUTPUT_WORDS] == kind)
        member[own] = edges[-1] + np.arange(len(own))
        edges.append(edges[-1] + len(own) + 1)
    found = hashes[order] if len(order) else np.zeros(1, dtype=np.uint64)
    return Vocabulary(found, slots, kinds, member, np.array(edges), class_of_ending)


def outputs(vocabulary: Vocabulary, tokens: Tokens) -> np.ndarray:
    """Output column of each word: its own, or that of the rest of its class."""
    own = vocabulary.member[tokens.index]
    return np.where((tokens.index >= 0) & (own >= 0), own, vocabulary.edges[tokens.kind + 1] - 1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _softmax(x: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log probability of one column per row, the exponentials and their sums; ``x`` is overwritten."""
    x -= x.max(axis=1, keepdims=True)
    chosen = x[np.arange(len(at)), at]
    np.exp(x, out=x)
    total = x @ np.ones(x.shape[1], dtype=x.dtype)
    return chosen - np.log(total), x, total


class RecurrentModel:
    """GRU over output columns, with the class-factored softmax.

    Inputs are the columns of the words before; column 0 is the end of a document, and so
    also what comes before its first word.
    """

    def __init__(self, edges: np.ndarray, column_counts: np.ndarray, hidden: int = HIDDEN, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.edges = edges
        self.kind = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
        usual = np.log(column_counts + 0.5)
        classes = np.log(np.bincount(self.kind, column_counts, len(edges) - 1) + 0.5)
        shape = {"seen": (len(self.kind), 3 * hidden), "again": (hidden, 3 * hidden), "by_class": (hidden, len(classes)), "by_word": (hidden, len(usual))}
        self.w = {k: rng.normal(0, 0.1, s).astype(np.float32) for k, s in shape.items()}
        self.w |= {"class_bias": (classes - classes.mean()).astype(np.float32), "word_bias": usual.astype(np.float32)}
        self.hidden = hidden

    def weights(self) -> np.ndarray:
        """All weights in a row."""
        return np.concatenate([self.w[k].ravel() for k in sorted(self.w)])

    def copy(self, weights: np.ndarray | None = None) -> RecurrentModel:
        """A model of its own with these weights, in the order of ``weights``, or the same ones."""
        new = copy(self)
        flat = self.weights() if weights is None else weights
        ends = np.cumsum([self.w[k].size for k in sorted(self.w)])
        new.w = {k: part.reshape(self.w[k].shape).copy() for k, part in zip(sorted(self.w), np.split(flat, ends[:-1]), strict=True)}
        return new

    def step(self, h: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Next state for a batch, and what its gradient needs."""
        n = self.hidden
        x, u = self.w["seen"][seen], h @ self.w["again"]
        gates = _sigmoid(x[:, : 2 * n] + u[:, : 2 * n])
        keep, use = gates[:, :n], gates[:, n:]
        new = np.tanh(x[:, 2 * n :] + use * u[:, 2 * n :])
        return new + keep * (h - new), (h, seen, keep, use, new, u[:, 2 * n :])

    def log_probabilities(self, h: np.ndarray, target: np.ndarray, grads: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log probability of each target column; with ``grads``, also adds up gradients of their negated sum."""
        kind = self.kind[target]
        rows = np.arange(len(target))
        scores = h @ self.w["by_class"]
        scores += self.w["class_bias"]
        (out, slope, total), back = _softmax(scores, kind), None
        if grads is not None:
            slope /= total[:, None]
            slope[rows, kind] -= 1
            back = slope @ self.w["by_class"].T
            grads["by_class"] += h.T @ slope
            grads["class_bias"] += slope.sum(axis=0)
        order = np.argsort(kind, kind="stable")
        bounds = np.searchsorted(kind[order], np.arange(len(self.edges)))
        for c in range(len(self.edges) - 1):
            some = order[bounds[c] : bounds[c + 1]]
            a, b = self.edges[c], self.edges[c + 1]
            if b - a < 2 or not some.size:
                continue
            own, at = h[some], target[some] - a
            scores = own @ self.w["by_word"][:, a:b]
            scores += self.w["word_bias"][a:b]
            found, slope, total = _softmax(scores, at)
            out[some] += found
            if grads is not None:
                slope /= total[:, None]
                slope[np.arange(len(some)), at] -= 1
                back[some] += slope @ self.w["by_word"][:, a:b].T
                grads["by_word"][:, a:b] += own.T @ slope
                grads["word_bias"][a:b] += slope.sum(axis=0)
        return out, back

    def fit(self, columns: np.ndarray, window: int = WINDOW, streams: int = STREAMS, rate: float = 0.01) -> list[float]:
        """One pass over a run of tokens, cut into parallel streams; gradients stop at windows, the state doesn't.

        Returns the mean loss of each window.
        """
        streams = max(1, min(streams, len(columns) // (2 * window)))
        length = (len(columns) - 1) // streams
        if length < 1:
            return []
        seen = columns[: streams * length].reshape(streams, length)
        target = columns[1 : streams * length + 1].reshape(streams, length)
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.w.items()}
        h, losses, n = np.zeros((streams, self.hidden), dtype=np.float32), [], self.hidden
        total = -(-length // window)
        for turn, at in enumerate(range(0, length, window)):
            grads = {k: np.zeros_like(v) for k, v in self.w.items()}
            states, saved = [], []
            for t in range(at, min(at + window, length)):
                h, kept = self.step(h, seen[:, t])
                states.append(h)
                saved.append(kept)
            wanted = target[:, at : at + len(states)].T.ravel()
            found, back = self.log_probabilities(np.concatenate(states), wanted, grads)
            losses.append(float(-found.mean()))
            back = back.reshape(len(states), streams, n)
            carry, inputs = np.zeros_like(h), []
            for t in reversed(range(len(states))):
                before, word, keep, use, new, u = saved[t]
                dh = back[t] + carry
                dnew = dh * (1 - keep) * (1 - new * new)
                dkeep = dh * (before - new) * keep * (1 - keep)
                duse = dnew * u * use * (1 - use)
                dx = np.concatenate([dkeep, duse, dnew], axis=1)
                du = np.concatenate([dkeep, duse, dnew * use], axis=1)
                inputs.append((word, dx))
                grads["again"] += before.T @ du
                carry = dh * keep + du @ self.w["again"].T
            words, slopes = (np.concatenate(v) for v in zip(*inputs, strict=True))
            order = np.argsort(words, kind="stable")
            there, first = np.unique(words[order], return_index=True)
            grads["seen"][there] = np.add.reduceat(slopes[order], first, axis=0)
            norm = np.sqrt(sum(float((g * g).sum()) for g in grads.values())) / len(wanted)
            scale = min(1.0, 1.0 / max(norm, 1e-9)) / len(wanted)
            pace = rate * (1 - 0.9 * turn / total)
            for k, (m, v) in moments.items():
                g = grads[k] * np.float32(scale)
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                self.w[k] -= (pace / (1 - 0.9 ** (turn + 1))) * m / (np.sqrt(v / (1 - 0.99 ** (turn + 1))) + 1e-6)
        return losses

    def score(self, columns: np.ndarray, first: np.ndarray, at_once: int = 1 << 15) -> np.ndarray:
        """Natural log probability of every text, given its columns from ``first`` on; each ends with column 0.

        Texts run side by side, longest first, in windows; the state is carried from window to window.
        """
        size = np.diff(first)
        order = np.argsort(-size, kind="stable")
        starts, size = first[:-1][order], size[order]
        scores = np.zeros(len(order))
        h = np.zeros((len(order), self.hidden), dtype=np.float32)
        last = np.zeros(len(order), dtype=np.int64)
        at = 0
        while (live := int(np.searchsorted(-size, -at, side="left"))) > 0:
            states, targets, owners = [], [], []
            room = at_once
            while live and room > 0:
                h = h[:live]
                h, _ = self.step(h, last[:live])
                last = columns[starts[:live] + at]
                states.append(h)
                targets.append(last)
                owners.append(np.arange(live))
                room -= live
                at += 1
                live = int(np.searchsorted(-size, -at, side="left"))
            found, _ = self.log_probabilities(np.concatenate(states), np.concatenate(targets))
            scores[: len(states[0])] += np.bincount(np.concatenate(owners), found, len(states[0]))
        out = np.empty_like(scores)
        out[order] = scores
        return out


def text_columns(vocabulary: Vocabulary, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Output columns of whole texts, each closed by the end, and where each text starts."""
    return np.insert(outputs(vocabulary, tokens), tokens.first[1:], 0), tokens.first + np.arange(len(tokens.first))


def train(texts: list[str]) -> tuple[Vocabulary, RecurrentModel]:
    """Dictionary and first network from sample texts in random order."""
    vocabulary = build_vocabulary(texts)
    raw = [t.encode() for t in texts]
    data = np.frombuffer(b"".join(raw), dtype=np.uint8)
    tokens = read_tokens(vocabulary, data, np.cumsum([0, *map(len, raw)]))
    columns, _ = text_columns(vocabulary, tokens)
    model = RecurrentModel(vocabulary.edges, np.bincount(columns, minlength=vocabulary.edges[-1]))
    model.fit(columns[:FIRST_TOKENS])
    return vocabulary, model


def _learn(vocabulary: Vocabulary, model: RecurrentModel, rate: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weights after learning from a task's texts, in parts, and the number of tokens behind them."""
    model = model.copy()
    held: list[np.ndarray] = []
    waiting = learned = 0

    def learn() -> None:
        nonlocal waiting, learned
        model.fit(np.concatenate([np.zeros(1, dtype=np.int32), *held]), streams=TASK_STREAMS, rate=rate)
        learned += waiting
        waiting = 0
        held.clear()

    for batch in batches:
        for _, _, data, offsets in chunks(text_array(batch, "text")):
            held.append(text_columns(vocabulary, read_tokens(vocabulary, data, offsets))[0].astype(np.int32))
            waiting += len(held[-1])
            if waiting >= TASK_TOKENS:
                learn()
    if waiting:
        learn()
    if learned:
        parts = np.array_split(model.weights(), WEIGHT_PARTS)
        columns = [pa.array(range(WEIGHT_PARTS), pa.int64()), pa.array([learned] * WEIGHT_PARTS), pa.array([p.tobytes() for p in parts])]
        yield pa.RecordBatch.from_arrays(columns, ["part", "tokens", "weights"])


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mean of each part's weights, by tokens."""
    sums: dict[int, np.ndarray] = {}
    tokens: dict[int, int] = {}
    for batch in batches:
        for part, n, raw in zip(batch.column("part").to_pylist(), batch.column("tokens").to_pylist(), batch.column("weights"), strict=True):
            sums[part] = sums.get(part, 0.0) + n * np.frombuffer(raw.as_py(), dtype=np.float32).astype(np.float64)
            tokens[part] = tokens.get(part, 0) + n
    if sums:
        columns = [pa.array(list(sums)), pa.array([tokens[p] for p in sums]), pa.array([(v / tokens[p]).astype(np.float32).tobytes() for p, v in sums.items()])]
        yield pa.RecordBatch.from_arrays(columns, ["part", "tokens", "weights"])


def learn_from_all(texts: DataFrame, vocabulary: Vocabulary, model: RecurrentModel, rounds: int = ROUNDS) -> tuple[RecurrentModel, int]:
    """The model after learning from every row of ``texts`` (columns ``key`` and ``text``), and the tokens it learned from.

    Only one averaged set of weights reaches the driver in each round.
    """
    shape = "part long, tokens long, weights binary"
    learned = 0
    for turn in range(rounds):
        sent = texts.sparkSession.sparkContext.broadcast((vocabulary, model))
        rate = TASK_RATE * (1 - turn / rounds)
        share = texts.where(F.pmod(F.shiftright("key", 9), F.lit(rounds)) == turn).select("text")
        found = (
            share.mapInArrow(lambda b, sent=sent, rate=rate: _learn(*sent.value, rate, b), shape)
            .repartition(WEIGHT_PARTS, "part")
            .mapInArrow(_average, shape)
            .collect()
        )
        if found:
            model = model.copy(np.frombuffer(b"".join(r["weights"] for r in sorted(found)), dtype=np.float32))
            learned += found[0]["tokens"]
    return model, learned


def _count_known(vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(vocabulary.hashes), dtype=np.int64)
    for batch in batches:
        for _, _, data, offsets in chunks(text_array(batch, "text")):
            index = read_tokens(vocabulary, data, offsets).index
            counts += np.bincount(index[index >= 0], minlength=len(counts))
    there = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(counts[there])], ["word", "n"])


def _send_rare(vocabulary: Vocabulary, buckets: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words outside the dictionary by hash, with their row's key; the low bits hold class and use.

    Each row with such words also sends its own key as a word of class ``END_CLASS``, which no word has:
    rows that are equal share a key, and these marks count them.
    """
    for batch in batches:
        ids, learn = batch.column("key").to_numpy(), batch.column("learn").to_numpy(zero_copy_only=False)
        words, docs = [], []
        for first, _, data, offsets in chunks(text_array(batch, "text")):
            tokens = read_tokens(vocabulary, data, offsets)
            rare = np.flatnonzero(tokens.index < 0)
            text = first + np.searchsorted(tokens.first, rare, side="right") - 1
            low = tokens.kind[rare].astype(np.uint64) << np.uint64(1) | learn[text].astype(np.uint64)
            words.append(tokens.hashes[rare] & ~np.uint64(127) | low)
            docs.append(ids[text])
            marked = ids[np.unique(text)]
            words.append(marked.view(np.uint64) & ~np.uint64(127))
            docs.append(marked)
        if not words:
            continue
        word, doc = np.concatenate(words), np.concatenate(docs)
        bucket = (word >> np.uint64(7)) % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        cut = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
        rows = [(b, word[o].tobytes(), doc[o].tobytes()) for b in range(buckets) if (o := order[cut[b] : cut[b + 1]]).size]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["bucket", "word", "doc"])


def _count_rare(batches: Iterator[pa.RecordBatch], blocks: int) -> Iterator[pa.RecordBatch]:
    """Per row key: sum of log10(count + 1) over its rare words, how many are known, and how many rows share the key.

    A last row, of block -1, holds the tokens and words of each class.
    """
    held = list(batches)
    word, doc = (
        np.frombuffer(b"".join(x.as_py() for b in held for x in b.column(c)), dtype=k) for c, k in (("word", "<u8"), ("doc", "<i8"))
    )
    names, at = np.unique(word >> np.uint64(1), return_inverse=True)
    counts = np.bincount(at, (word & np.uint64(1)).astype(np.int64), len(names))
    kind = (names & np.uint64(63)).astype(np.int64)
    mark = kind == END_CLASS
    counts[mark] = 0
    known = counts > 0
    ids, owner = np.unique(doc, return_inverse=True)
    logs = np.bincount(owner, np.log10(counts + 1)[at], len(ids))
    held_known = np.bincount(owner, known[at], len(ids)).astype(np.int64)
    yield by_block(ids, blocks, logs, held_known, np.bincount(owner, mark[at], len(ids)).astype(np.int64))
    tokens = np.bincount(kind, counts, CLASSES)
    words = np.bincount(kind[known], minlength=CLASSES).astype(np.int64)
    row = (-1, *[v.tobytes() for v in (np.arange(CLASSES), tokens, words, np.zeros(CLASSES, dtype=np.int64))])
    yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row], ["block", "0", "1", "2", "3"])


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums for one row of each key and, apart from them, per class."""
    held = list(batches)
    for is_class in (False, True):
        some = [b.filter(pa.array((b.column("block").to_numpy() < 0) == is_class)) for b in held]
        ids, *values = from_blocks(iter(some), "<f8", "<i8", "<i8")
        names, at = np.unique(ids, return_inverse=True)
        *sums, rows = (np.bincount(at, v, len(names)) for v in values)
        sums = [v / np.maximum(rows, 1) for v in sums]
        yield pa.RecordBatch.from_arrays(
            [pa.array(names), pa.array(np.full(len(names), is_class)), pa.array(sums[0].astype(np.float64)), pa.array(sums[1].astype(np.int64))],
            ["id", "is_class", "logs", "known"],
        )


def score_documents(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every whole text by the model and by smoothed word counts.

    ``learn`` marks the documents to learn from.  A text is its words in lower case (ASCII) and an end,
    so a null or empty one is just an end.  ``base_score`` adds log10((c + 1) / (N + V + 1)) per token;
    ``n_known`` counts tokens with c > 0 and ``train_tokens`` is N.  Ids may be null or repeated; where
    ``learn`` is null, the text is scored but not learned from.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.col(text_col).alias("text"),
        F.coalesce(learn, F.lit(False)).alias("learn"),
        F.xxhash64(F.col(id_col).cast("long"), F.col(text_col)).alias("key"),
    )
    learned = texts.where("learn").count()
    luck = F.pmod("key", F.lit(1_000_003)) / 1_000_003.0
    place = F.lit(1) + F.pmod(F.shiftright("key", 20), F.greatest(F.lit(1), F.char_length("text") - SAMPLE_CHARS + 1))
    sample = texts.where(F.col("learn") & (luck * learned < SAMPLE_DOCUMENTS) & F.col("text").isNotNull())
    passages = sample.select("key", F.substring("text", place.cast("int"), F.lit(SAMPLE_CHARS)).alias("text")).collect()
    vocabulary, model = train([r["text"] for r in sorted(passages)])
    model, _ = learn_from_all(texts.where("learn"), vocabulary, model)
    sent = spark.sparkContext.broadcast((vocabulary, model))

    counts = np.zeros(len(vocabulary.hashes), dtype=np.int64)
    counted = texts.where("learn").mapInArrow(lambda b: _count_known(sent.value[0], b), "word long, n long")
    for word, n in counted.groupBy("word").agg(F.sum("n")).collect():
        counts[word] = n
    rare = (
        texts.mapInArrow(lambda b: _send_rare(sent.value[0], buckets, b), "bucket long, word binary, doc binary")
        .repartition(buckets, "bucket")
        .mapInArrow(lambda b: _count_rare(b, buckets), block_schema(3))
        .repartition(buckets, "block")
        .mapInArrow(_sum_up, "id long, is_class boolean, logs double, known long")
        .checkpoint()
    )
    rest_tokens, rest_words = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in rare.where("is_class").collect():
        rest_tokens[row["id"]], rest_words[row["id"]] = row["logs"], row["known"]
    n_tokens = int(counts.sum() + rest_tokens.sum()) + learned
    n_words = int((counts > 0).sum() + rest_words.sum()) + (learned > 0)

    shared = vocabulary.member < 0
    rest_tokens += np.bincount(vocabulary.kinds[shared], counts[shared], CLASSES)
    rest_words += np.bincount(vocabulary.kinds[shared], counts[shared] > 0, CLASSES)
    log_rest = np.log10(rest_tokens + rest_words + 1)
    log_counts = np.log10(counts + 1)
    log_end, log_all = float(np.log10(learned + 1)), float(np.log10(n_tokens + n_words + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, model = sent.value
        for batch in batches:
            sums, columns, sizes = [], [], []
            for _, _, data, offsets in chunks(text_array(batch, "text")):
                tokens = read_tokens(vocabulary, data, offsets)
                there = tokens.index >= 0
                logs = np.where(there, log_counts[tokens.index], 0.0)
                own = there & (vocabulary.member[tokens.index] >= 0)
                inside = np.where(own, 0.0, logs - log_rest[tokens.kind])
                sums.append(np.stack([per_text(v, tokens.first) for v in (logs, inside, (there & (counts[tokens.index] > 0)).astype(np.float64))]))
                found, first = text_columns(vocabulary, tokens)
                columns.append(found.astype(np.int32))
                sizes.append(np.diff(first))
            if not sums:
                continue
            size = np.concatenate(sizes)
            logs, inside, known = np.concatenate(sums, axis=1)
            natural = model.score(np.concatenate(columns), np.concatenate([[0], np.cumsum(size)]))
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, ("doc_id", "learn", "key")), *map(pa.array, (size, known.astype(np.int64), logs, natural / np.log(10) + inside))],
                ["doc_id", "learn", "key", "n_tokens", "known", "logs", "score"],
            )

    scored = texts.mapInArrow(run, "doc_id long, learn boolean, key long, n_tokens long, known long, logs double, score double")
    rest = rare.where("not is_class").select(F.col("id").alias("key"), F.col("logs").alias("more"), F.col("known").alias("also"))
    more, also = F.coalesce("more", F.lit(0.0)), F.coalesce("also", F.lit(0))
    return scored.join(rest, "key", "left").select(
        "doc_id",
        "learn",
        "n_tokens",
        (F.col("known") + also + int(learned > 0)).alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + more + log_end - F.col("n_tokens") * log_all).alias("base_score"),
        (F.col("score") + more).alias("score"),
    )
