"""Language of texts by a convolutional network over bytes.

Bytes in lower case (ASCII) become fixed random vectors.  Filters two, three and four
bytes wide run over windows of ``WINDOW`` bytes; each filter's largest response goes to a
softmax over the languages.  Filters and softmax are trained in numpy on labelled text.

A text is cut into windows from its first to its last byte, and its windows'
probabilities are averaged by the bytes they hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pmcast.llm.arrays import LOWER, chunks, text_array

WINDOW = 256
DEPTH = 6
WIDTHS = (2, 3, 4)
FILTERS = 12
#: Labelled texts that the network learns from, for each language, and characters taken of each.
SAMPLE_TEXTS = 1200
SAMPLE_CHARS = 1000
#: Steps of 64 windows; small samples are seen more often.
STEPS = 1200
UNDETERMINED = "und"


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all windows, one row each and zeros after a text's end, their text and their size."""
    size = np.diff(offsets)
    parts = -(-size // WINDOW)
    text = np.repeat(np.arange(len(size)), parts)
    at = (np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts)) * WINDOW
    held = np.minimum(size[text] - at, WINDOW)
    place = np.minimum((offsets[text] + at)[:, None] + np.arange(WINDOW), max(len(data) - 1, 0))
    rows = LOWER[data][place] if len(text) else np.zeros((0, WINDOW), dtype=np.uint8)
    rows[np.arange(WINDOW) >= held[:, None]] = 0
    return rows, text, held


class ByteNetwork:
    def __init__(self, languages: list[str], seed: int = 1):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.vectors = rng.normal(0, 1, (256, DEPTH)).astype(np.float32)
        self.vectors[0] = 0
        wide, n = max(WIDTHS), len(WIDTHS) * FILTERS
        self.mask = np.zeros((wide * DEPTH, n), dtype=np.float32)
        for k, width in enumerate(WIDTHS):
            self.mask[: width * DEPTH, k * FILTERS : (k + 1) * FILTERS] = 1
        self.filters = (rng.normal(0, 0.3, self.mask.shape) * self.mask).astype(np.float32)
        self.out = np.zeros((n + 1, len(languages)), dtype=np.float32)

    def _responses(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        seen = self.vectors[rows].reshape(len(rows), -1)
        wide = max(WIDTHS) * DEPTH
        steps = WINDOW - max(WIDTHS) + 1
        runs = np.lib.stride_tricks.as_strided(seen, (len(rows), steps, wide), (seen.strides[0], DEPTH * seen.itemsize, seen.itemsize))
        runs = np.ascontiguousarray(runs)
        return runs, (runs.reshape(-1, wide) @ self.filters).reshape(len(rows), steps, -1)

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        scores = pooled @ self.out[:-1] + self.out[-1]
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Probability of each language for each window."""
        found = [self._softmax(np.tanh(self._responses(rows[i : i + 64])[1].max(axis=1))) for i in range(0, len(rows), 64)]
        return np.concatenate(found) if found else np.zeros((0, len(self.languages)), dtype=np.float32)

    def fit(self, rows: np.ndarray, labels: np.ndarray, steps: int = STEPS, seed: int = 2, rate: float = 0.01) -> None:
        rng = np.random.default_rng(seed)
        params = [self.filters, self.out]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
        passes = -(-steps // max(1, -(-len(rows) // 64)))
        turn, total = 0, passes * -(-len(rows) // 64)
        for _ in range(passes):
            order = rng.permutation(len(rows))
            for at in range(0, len(order), 64):
                some = order[at : at + 64]
                runs, responses = self._responses(rows[some])
                peak = responses.argmax(axis=1)
                pooled = np.tanh(np.take_along_axis(responses, peak[:, None], axis=1)[:, 0])
                slope = self._softmax(pooled)
                slope[np.arange(len(some)), labels[some]] -= 1
                slope /= len(some)
                back = slope @ self.out[:-1].T * (1 - pooled**2)
                best = runs[np.arange(len(some))[:, None], peak]
                grads = [np.einsum("bfw,bf->wf", best, back) * self.mask, np.concatenate([pooled.T @ slope, slope.sum(axis=0)[None]])]
                turn += 1
                pace = rate * (1 - 0.9 * turn / total)
                for p, g, (m, v) in zip(params, grads, moments, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    p -= pace * (m / (1 - 0.9**turn)) / (np.sqrt(v / (1 - 0.99**turn)) + 1e-7)


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id") -> ByteNetwork | None:
    """Network from about ``SAMPLE_TEXTS`` texts of each language, drawn by hash; None if no row has a language.

    The hash is over id and text, so copies are drawn one by one.
    """
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null and text != ''")
    counts = known.groupBy("lang").agg(F.count(F.lit(1)).alias("held"))
    draw = F.xxhash64("id", "text", F.lit(5))
    luck = F.pmod(draw, F.lit(1_000_003)) / 1_000_003.0
    place = F.lit(1) + F.pmod(F.shiftright(draw, 20), F.greatest(F.lit(1), F.char_length("text") - SAMPLE_CHARS + 1))
    sample = (  # the network has an output for each language, so their counts are few
        known.join(F.broadcast(counts), "lang")
        .where(luck * F.col("held") < SAMPLE_TEXTS)
        .select("lang", F.substring("text", place.cast("int"), F.lit(SAMPLE_CHARS)).alias("text"))
        .collect()
    )
    if not sample:
        return None
    sample.sort()
    network = ByteNetwork(sorted({r["lang"] for r in sample}))
    raw = [r["text"].encode() for r in sample]
    rows, text, held = windows(np.frombuffer(b"".join(raw), dtype=np.uint8), np.cumsum([0, *map(len, raw)]))
    labels = np.array([network.languages.index(r["lang"]) for r in sample])
    network.fit(rows[held > 16], labels[text[held > 16]])
    return network


_LETTER = np.zeros(256, dtype=bool)
_LETTER[97:123] = _LETTER[65:91] = True


def predict_language(docs: DataFrame, network: ByteNetwork | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``lang_pred`` and its probability, ``score``, for every whole text.

    A text that is null or has no letter is ``und`` with score 0, as are all if there is no network.
    """
    sent = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = sent.value
        for batch in batches:
            names, scores = [], []
            for _, _, data, offsets in chunks(text_array(batch, "text")):
                n = len(offsets) - 1
                if network is None:
                    names += [UNDETERMINED] * n
                    scores += [0.0] * n
                    continue
                rows, text, held = windows(data, offsets)
                found = network.predict(rows) * held[:, None]
                mean = np.stack([np.bincount(text, column, n) for column in found.T], axis=1)
                best = mean.argmax(axis=1)
                share = mean[np.arange(n), best] / np.maximum(np.diff(offsets), 1)
                letters = np.concatenate([[0], np.cumsum(_LETTER[data])])
                lettered = letters[offsets[1:]] > letters[offsets[:-1]]
                for i in np.flatnonzero(~lettered):  # other alphabets
                    lettered[i] = any(map(str.isalpha, data[offsets[i] : offsets[i + 1]].tobytes().decode()))
                names += [network.languages[b] if ok else UNDETERMINED for b, ok in zip(best, lettered, strict=True)]
                scores += np.where(lettered, np.clip(share, 0, 1), 0.0).tolist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"]
            )

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double")
