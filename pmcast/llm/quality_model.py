"""Text quality by naive Bayes support vectors over byte n-grams.

A text is the set of its three-byte grams, hashed to ``FEATURES`` places.  Each indicator is
scaled by the log ratio of its counts in the two classes, and a linear model with hinge loss
is fitted on top by dual coordinate descent.  Margins become probabilities by a
logistic curve fitted on examples that the model has not seen.

The model is fitted on a bounded sample of labelled rows; every text is scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pmcast.llm.arrays import chunks, text_array

FEATURES = 1 << 18
SAMPLE_ROWS = 10_000
PASSES = 8
COST = 1.0
THRESHOLD = 0.3


def gram_places(data: np.ndarray) -> np.ndarray:
    """Place of the gram that starts at each byte; a short text is filled up with zeros."""
    wide = np.concatenate([data, np.zeros(2, dtype=np.uint8)]).astype(np.uint32)
    grams = wide[:-2] | wide[1:-1] << np.uint32(8) | wide[2:] << np.uint32(16)
    return (grams * np.uint32(2654435761)) >> np.uint32(32 - 18)


def text_features(data: np.ndarray, offsets: np.ndarray, scratch: np.ndarray) -> Iterator[np.ndarray]:
    """The distinct places of each text.  ``scratch`` needs ``FEATURES`` longs and holds anything."""
    places = gram_places(data)
    order = np.arange(len(data))
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        own = places[a : max(a, b - 2)] if b - a > 2 else gram_places(data[a:b])[:1]
        scratch[own] = order[: len(own)]
        yield own[scratch[own] == order[: len(own)]]


class SupportVectors:
    """Linear model over scaled indicators, each text brought to length one."""

    def __init__(self, texts: list[np.ndarray], labels: np.ndarray, cost: float = COST, passes: int = PASSES, seed: int = 1):
        sides = labels > 0
        held = [np.ones(FEATURES), np.ones(FEATURES)]
        for own, side in zip(texts, sides, strict=True):
            held[int(side)][own] += 1
        self.ratio = np.log(held[1] / held[1].sum()) - np.log(held[0] / held[0].sum())
        self.weights, self.bias = np.zeros(FEATURES), 0.0
        self.slope, self.shift = 1.0, float(np.log((sides.sum() + 1) / ((~sides).sum() + 1)))
        if not sides.any() or sides.all():
            self.slope = 0.0  # one class only: every text gets its share
            self._square()
            return
        rng = np.random.default_rng(seed)
        tried = rng.permutation(len(texts))
        kept, aside = tried[len(tried) // 5 :], tried[: len(tried) // 5]
        scaled = [self.ratio[own] for own in texts]
        scaled = [x / max(np.sqrt(x @ x), 1e-9) for x in scaled]
        alpha, sign = np.zeros(len(texts)), np.where(sides, 1.0, -1.0)
        # The rarer class costs more, so that both count alike.
        most = cost * np.where(sides, 1.0, sides.sum() / (~sides).sum())
        for _ in range(passes):
            for i in rng.permutation(kept):
                gradient = sign[i] * (self.weights[texts[i]] @ scaled[i] + self.bias) - 1
                new = min(max(alpha[i] - gradient / 2, 0.0), most[i])  # the row and its constant have length one each
                if new != alpha[i]:
                    change = (new - alpha[i]) * sign[i]
                    self.weights[texts[i]] += change * scaled[i]
                    self.bias += change
                    alpha[i] = new
        margins = np.array([self.weights[texts[i]] @ scaled[i] + self.bias for i in aside])
        self._calibrate(margins, sides[aside].astype(float))
        self._square()

    def _square(self) -> None:
        self.linear, self.squares = self.ratio * self.weights, self.ratio**2

    def _calibrate(self, margins: np.ndarray, wanted: np.ndarray) -> None:
        """Logistic curve from margins to probabilities by Newton's method with a little ridge."""
        x = np.stack([margins, np.ones_like(margins)], axis=1)
        w = np.array([1.0, 0.0])
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            slope = x.T @ (p - wanted) + 1e-2 * w
            w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), slope)
        self.slope, self.shift = max(float(w[0]), 0.0), float(w[1])

    def probability(self, own: np.ndarray) -> float:
        margin = self.linear[own].sum() / max(np.sqrt(self.squares[own].sum()), 1e-9) + self.bias
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30))))


def fit(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> SupportVectors:
    """Model from about ``rows`` labelled texts, drawn by a hash of their id.

    ``docs`` needs doc_id and text, ``labels`` doc_id and a label, 0 or 1; null labels are left out.
    """
    known = labels.where("doc_id is not null and label is not null")
    luck = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1_000_003)) / 1_000_003.0
    drawn = known.where(luck * known.count() < rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scratch = np.zeros(FEATURES, dtype=np.int64)
        for batch in batches:
            found = [own.astype("<i4").tobytes() for _, _, *part in chunks(text_array(batch, "text")) for own in text_features(*part, scratch)]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(found, pa.binary())], ["label", "places"])

    # The draw has a bounded number of rows with two numbers each.
    joined = docs.select("doc_id", "text").join(F.broadcast(drawn.select("doc_id", F.col("label").cast("int").alias("label"))), "doc_id")
    rows_seen = joined.select("text", "label").mapInArrow(run, "label int, places binary").collect()
    rows_seen.sort(key=lambda r: (r["label"], r["places"]))
    return SupportVectors([np.frombuffer(r["places"], "<i4") for r in rows_seen], np.array([r["label"] for r in rows_seen], dtype=int))


def score_quality(docs: DataFrame, model: SupportVectors, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Probability of label 1 for every whole text; null and empty texts get one too."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scratch = np.zeros(FEATURES, dtype=np.int64)
        for batch in batches:
            scores = [sent.value.probability(own) for _, _, *part in chunks(text_array(batch, "text")) for own in text_features(*part, scratch)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, score double")
