"""Toxicity scores from subword embeddings, trained in numpy.

A passage is the average of the vectors of its character n-grams, and a linear
softmax reads the label off that average; vectors and softmax are learned
together. Misspelled words share n-grams, and so vectors, with the words that
they stand for. Few words decide, so a document is scored by its worst passage:
training starts from random passages and then turns, round by round, to the ones
that the model so far finds worst.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeframe.llm.columns import derive
from gradeframe.llm.textbytes import slices, utf8

#: Lengths of the n-grams in bytes; the space around a word belongs to it.
GRAMS = (3, 5, 7)
BUCKET_BITS = 18
PASSAGE_BYTES = 64
STEP_BYTES = 16

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[[b for b in range(128) if not chr(b).isalnum()]] = 32


@dataclass(frozen=True)
class ToxicityModel:
    """``weights``: what each n-gram bucket adds to a passage's average."""

    weights: np.ndarray
    slope: float
    intercept: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """From 0 to 1 for each text; null and texts without words get the floor."""
        worst = worst_passages(self.weights, *_grams(texts))[1]
        return 1 / (1 + np.exp(-np.clip(self.slope * worst + self.intercept, -30, 30)))


def _grams(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """For each n-gram length the bucket at each byte (bucket 0: none starts
    there), and the bounds of the texts."""
    space, nothing = (pa.scalar(x, pa.large_string()) for x in (" ", ""))
    lower = pc.utf8_lower(pc.fill_null(texts, "")).cast(pa.large_string())
    data, bounds = utf8(pc.binary_join_element_wise(space, lower, space, nothing))
    data = _FOLD[data]
    space = data == 32
    spaces = np.concatenate([[0], np.cumsum(space, dtype=np.int32)])
    found = []
    code, done = np.zeros(len(data), np.uint64), 0
    for size in GRAMS:
        count = max(0, len(data) - size + 1)
        code = code[:count]
        for k in range(done, size):
            code *= np.uint64(0x9E3779B97F4A7C15)
            code += data[k:k + count]
        done = size
        bucket = np.zeros(len(data), np.int32)
        bucket[:count] = ((code * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32) | 1
        bucket[:count] *= spaces[size - 1:size - 1 + count] == spaces[1:1 + count]
        found.append(bucket)
    return found, bounds


def worst_passages(weights: np.ndarray, grams: list[np.ndarray], bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the passage with the highest average starts in each text, and that average."""
    total, number = np.zeros(len(grams[0]), np.float32), np.zeros(len(grams[0]), np.int32)
    for bucket in grams:
        total += weights[bucket]
        number += bucket > 0
    sums = np.concatenate([[0.0], np.cumsum(total, dtype=np.float64)])
    counts = np.concatenate([[0], np.cumsum(number)])
    sizes = np.diff(bounds)
    steps = np.maximum(1, -(-(sizes - PASSAGE_BYTES) // STEP_BYTES) + 1)
    first = np.concatenate([[0], np.cumsum(steps)])[:-1]
    start = np.repeat(bounds[:-1], steps) + STEP_BYTES * (np.arange(steps.sum()) - np.repeat(first, steps))
    stop = np.minimum(start + PASSAGE_BYTES, np.repeat(bounds[1:], steps))
    # short passages count as if they were filled up with n-grams of no weight
    mean = (sums[stop] - sums[start]) / np.maximum(counts[stop] - counts[start], PASSAGE_BYTES)
    best = np.maximum.reduceat(mean, first) if len(first) else mean
    hit = np.flatnonzero(mean == np.repeat(best, steps))
    return start[hit[np.searchsorted(hit, first)]] if len(first) else start, best


def fit(texts: list[str], labels: np.ndarray, dimensions: int = 8, rounds: int = 5, epochs: int = 3, seed: int = 7,
        rate: float = 0.5, caution: float = 0.5) -> ToxicityModel:
    """Train on texts and their labels (0 or 1). ``caution`` holds back n-grams
    that only few passages speak for. Every fifth text is left out of training:
    these tell how scores turn into chances."""
    rng = np.random.default_rng(seed)
    buckets = 1 << BUCKET_BITS
    vectors = rng.normal(0, 0.1, (buckets, dimensions)).astype(np.float32)
    vectors[0] = 0
    softmax = rng.normal(0, 0.1, (2, dimensions)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    squares, softmax_squares = np.full(buckets, caution, np.float32), np.float32(caution)
    column, labels = pa.array(texts, pa.large_string()), np.asarray(labels, np.int64)
    kept = np.arange(len(labels)) % 5 == 4
    if len(set(labels[kept])) < 2 or len(set(labels[~kept])) < 2:
        kept[:] = False
    trained, asked = column.filter(pa.array(~kept)), column.filter(pa.array(kept)) if kept.any() else column
    parts = [(_grams(trained.slice(a, b - a)), labels[~kept][a:b]) for a, b in slices(trained)]

    for turn in range(rounds):
        weights = vectors @ (softmax[1] - softmax[0])
        passages, wanted = [], []
        for (grams, bounds), label in parts:
            picks = [(rng.integers(bounds[:-1], bounds[1:]), slice(None)) for _ in range(0 if turn else 3)]
            if turn:
                # a random passage of a toxic text is most often clean: once the worst is known, it stands for the text
                clean = np.flatnonzero(label == 0)
                picks = [(worst_passages(weights, grams, bounds)[0], slice(None)),
                         (rng.integers(bounds[:-1], bounds[1:]), clean), (rng.integers(bounds[:-1], bounds[1:]), clean)]
            for start, use in picks:
                place = start[use, None] + np.arange(PASSAGE_BYTES)
                inside = place < bounds[1:][use, None]
                place = np.minimum(place, bounds[-1] - 1)
                passages.append(np.concatenate([g[place] * inside for g in grams], 1))
                wanted.append(label[use])
        ids, target = np.concatenate(passages), np.concatenate(wanted)
        scale = np.maximum((ids > 0).sum(1), PASSAGE_BYTES)
        share = np.where(target == 1, 0.5 / max(1, target.sum()), 0.5 / max(1, (1 - target).sum())) * len(target)
        for _ in range(epochs):
            for batch in np.array_split(rng.permutation(len(ids)), len(ids) // 512 + 1):
                hidden = vectors[ids[batch]].sum(1) / scale[batch, None]
                logits = hidden @ softmax.T + bias
                chance = 1 / (1 + np.exp(logits[:, 0] - logits[:, 1]))  # a softmax of two
                error = (chance - target[batch]) * share[batch]
                direction = softmax[1] - softmax[0]
                pull = np.bincount(ids[batch].ravel(), np.repeat(error / scale[batch], ids.shape[1]), buckets)
                pull[0] = 0
                touched = np.flatnonzero(pull)
                squares[touched] += pull[touched] ** 2
                vectors[touched] -= rate * (pull[touched] / np.sqrt(squares[touched]))[:, None] * direction
                slope = error @ hidden
                softmax_squares += np.float32(slope @ slope)
                softmax += np.outer([1, -1], rate * slope / np.sqrt(softmax_squares))
                bias += np.array([1, -1]) * 0.1 * error.mean()
    weights = vectors @ (softmax[1] - softmax[0])
    worst = np.concatenate([worst_passages(weights, *_grams(asked.slice(a, b - a)))[1] for a, b in slices(asked)])
    return ToxicityModel(weights.astype(np.float32), *calibrate(worst, labels[kept] if kept.any() else labels))


def calibrate(values: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and intercept that turn values into chances of label 1 (Newton's method)."""
    spread = float(values.std()) or 1.0
    design = np.stack([(values - values.mean()) / spread, np.ones(len(values))], 1)
    beta = np.zeros(2)
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        weight = np.maximum(chance * (1 - chance), 1e-6)
        penalty = np.diag([1e-2, 1e-6])
        beta -= np.linalg.solve(design.T * weight @ design + penalty,
                                design.T @ (chance - labels) + penalty @ beta)
    return float(beta[0] / spread), float(beta[1] - beta[0] * values.mean() / spread)


def training_rows(docs: DataFrame, labels: DataFrame, label: str, usable: F.Column, limit: int,
                  max_chars: int) -> DataFrame:
    """``text`` and ``label`` of at most ``limit`` labelled documents, picked by a
    hash of their ids. Texts longer than ``max_chars`` are left out of training,
    which bounds what the driver holds. A document that is labelled twice counts
    as 1 if either label is."""
    known = labels.where(usable & F.col("doc_id").isNotNull() & F.col(label).isNotNull()).groupBy("doc_id").agg(
        F.max(label).alias("label"))
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return docs.where(F.length("text") <= max_chars).select("doc_id", "text").join(F.broadcast(picked), "doc_id")


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document is kept for testing: a quarter, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, training_limit: int = 8_000,
          training_chars: int = 20_000, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    The model learns from at most ``training_limit`` labelled documents that are
    not held out. Null and empty texts get the lowest score. Without labels of
    both kinds nothing can be learned: then every score is 0.
    """
    rows = training_rows(docs, labels, "toxic", ~held_out(), training_limit, training_chars).toPandas().sort_values(
        ["doc_id", "text"])
    known = rows["label"].to_numpy(np.int64)
    if 0 < known.sum() < len(known):
        fitted = docs.sparkSession.sparkContext.broadcast(fit(rows["text"].tolist(), known))
        found = derive(docs, text, "score double", lambda texts: {"score": fitted.value.score(texts)})
    else:
        found = docs.withColumn("score", F.lit(0.0))
    return found.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
