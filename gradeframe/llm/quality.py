"""Quality of documents by co-training.

Two classifiers look at different sides of a document: one at what its text is
made of, one at its metadata (source, language, length). In each round, either
hands the documents that it is surest of, with its verdict, to the other as
further training rows. At the end both are calibrated on labelled documents that
they have not seen, and their verdicts are weighed against each other.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeframe.llm.columns import derive
from gradeframe.llm.textbytes import utf8, word_hashes
from gradeframe.llm.toxicity import calibrate, held_out

#: Kinds of bytes: small and capital letters, digits, spaces, line ends, sentence signs, other signs, non-ASCII.
_KIND = np.full(256, 6, np.int64)
for _kind, _bytes in enumerate((range(97, 123), range(65, 91), range(48, 58), (32, 9), (10, 13), b".,;:'\"?-()")):
    _KIND[list(_bytes)] = _kind
_KIND[128:] = 7

CATEGORIES = ("source", "lang")
BUCKETS = 32
TRUSTED = 0.95


def content_features(texts: pa.Array) -> np.ndarray:
    """How often each kind of byte follows each other kind, how many words repeat
    the one before, and how long words are; all zero for an empty text."""
    data, bounds = utf8(texts)
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    kinds = _KIND[data]
    pairs = np.bincount(owner[:-1] * 64 + kinds[:-1] * 8 + kinds[1:], minlength=64 * len(sizes)) if len(data) else (
        np.zeros(64 * len(sizes)))
    words, starts = word_hashes(texts)
    counts = np.diff(starts)
    same = np.concatenate([[0], np.cumsum(words[1:] == words[:-1]), [0]])[:len(words) + 1] if len(words) else np.zeros(1)
    same = np.append(same, same[-1]) if len(same) <= len(words) else same
    repeats = (same[starts[1:]] - same[starts[:-1]]) / np.maximum(counts, 1)
    shares = pairs.reshape(-1, 64) / np.maximum(sizes, 1)[:, None]
    return np.column_stack([np.sqrt(shares), repeats, np.log1p(sizes / np.maximum(counts, 1))]).astype(np.float32)


def _category(name: str) -> Column:
    return F.pmod(F.xxhash64(F.coalesce(F.col(name).cast("string"), F.lit(""))), F.lit(BUCKETS)).cast("int")


def _length(name: str) -> Column:
    return F.log1p(F.greatest(F.coalesce(F.col(name).cast("double"), F.lit(0.0)), F.lit(0.0)))


def _logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1.0, steps: int = 12) -> np.ndarray:
    """Weights of a regularized logistic regression; the last one is the intercept."""
    design = np.column_stack([features, np.ones(len(features))]).astype(np.float64)
    beta, ridge = np.zeros(design.shape[1]), np.full(design.shape[1], penalty)
    ridge[-1] = 1e-6
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        weight = np.maximum(chance * (1 - chance), 1e-5)
        beta -= np.linalg.solve(design.T * weight @ design + np.diag(ridge), design.T @ (chance - labels) + ridge * beta)
    return beta


def _apply(beta: np.ndarray, features: np.ndarray) -> np.ndarray:
    return features @ beta[:-1] + beta[-1]


@dataclass(frozen=True)
class QualityModel:
    """Weights of both views on the scale of calibrated log odds, and how they combine."""

    content: np.ndarray
    metadata: np.ndarray
    mix: np.ndarray


def co_train(content: np.ndarray, metadata: np.ndarray, labels: np.ndarray, rounds: int = 5,
             share: float = 0.1) -> QualityModel:
    """``labels``: 0, 1, or -1 where unknown. In a round, a view passes on at most
    ``share`` of the unlabelled rows for each verdict."""
    views = [content, metadata]
    asked = np.flatnonzero(labels >= 0)[4::5]  # kept for calibration
    if len(set(labels[asked])) < 2:
        asked = np.flatnonzero(labels >= 0)
        taught = [labels.copy(), labels.copy()]
    else:
        taught = [np.where(np.isin(np.arange(len(labels)), asked), -1, labels) for _ in views]
    unknown = np.flatnonzero(labels < 0)
    for turn in range(rounds + 1):
        fitted = [_logistic(view[known >= 0], known[known >= 0]) for view, known in zip(views, taught)]
        if turn == rounds or not len(unknown):
            break
        for view, beta, other in zip(views, fitted, taught[::-1]):
            chance = 1 / (1 + np.exp(-np.clip(_apply(beta, view[unknown]), -30, 30)))
            order, most = np.argsort(chance, kind="stable"), max(1, int(share * len(unknown)))
            for verdict, sure in ((0, order[:most][chance[order[:most]] <= 1 - TRUSTED]),
                                  (1, order[-most:][chance[order[-most:]] >= TRUSTED])):
                free = sure[other[unknown[sure]] < 0]
                other[unknown[free]] = verdict
    scaled = []
    for view, beta in zip(views, fitted):
        slope, intercept = calibrate(_apply(beta, view[asked]), labels[asked])
        slope = max(slope, 0.0)  # a view that errs more often than not has no say
        scaled.append(np.append(beta[:-1] * slope, beta[-1] * slope + intercept))
    odds = np.column_stack([_apply(beta, view[asked]) for view, beta in zip(views, scaled)])
    return QualityModel(*scaled, _logistic(odds, labels[asked], penalty=0.1))


def _one_hot(rows: dict[str, np.ndarray]) -> np.ndarray:
    length = rows["length"]
    return np.column_stack([*(np.eye(BUCKETS)[rows[c]] for c in CATEGORIES), length, length ** 2 / 10])


def classify(docs: DataFrame, labels: DataFrame, least: float = 0.5, labelled_limit: int = 8_000,
             unlabelled_limit: int = 8_000) -> DataFrame:
    """Add ``content_score``, ``metadata_score``, ``quality`` (each from 0 to 1) and
    ``accepted`` (``quality`` from ``least`` on).

    ``docs`` has the columns of ``documents``. The classifiers learn from at most
    so many labelled and unlabelled documents, picked by a hash of their ids; held
    out documents are in neither. Null metadata are a category of their own, a null
    text counts as empty. Without labels of both kinds every document is accepted.
    """
    spark = docs.sparkSession
    usable = ~held_out() & F.col("doc_id").isNotNull()
    known = labels.where(usable & F.col("quality").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("label"))
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled_limit)
    others = docs.where(usable).select("doc_id").join(known, "doc_id", "left_anti").distinct().orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(unlabelled_limit).withColumn("label", F.lit(-1))
    chosen = docs.select("doc_id", "text", *[_category(c).alias(c) for c in CATEGORIES], _length("n_chars").alias("length")
                         ).join(F.broadcast(picked.unionByName(others)), "doc_id")
    sample = derive(chosen, "text", "features array<float>", lambda t: {"features": list(content_features(t))}).drop(
        "text").toPandas().sort_values(["doc_id", "length"])
    target = sample["label"].to_numpy(np.int64)
    if len(set(target[target >= 0])) < 2:
        return docs.select("*", *[F.lit(1.0).alias(c) for c in ("content_score", "metadata_score", "quality")],
                           F.lit(True).alias("accepted"))
    model = co_train(np.stack(sample["features"].to_numpy()), _one_hot({c: sample[c].to_numpy() for c in (
        *CATEGORIES, "length")}), target)
    fitted = spark.sparkContext.broadcast(model)

    def odds(texts: pa.Array) -> dict[str, object]:
        return {"content_score": _apply(fitted.value.content, content_features(texts)).astype(np.float64)}

    weights = iter(model.metadata.tolist())
    terms = [F.element_at(F.array(*[F.lit(next(weights)) for _ in range(BUCKETS)]), _category(c) + 1) for c in CATEGORIES]
    length = _length("n_chars")
    metadata = terms[0] + terms[1] + next(weights) * length + next(weights) * length * length / 10 + next(weights)
    a, b, c = model.mix.tolist()

    def chance(value: Column) -> Column:
        return 1 / (1 + F.exp(-value))

    found = derive(docs, "text", "content_score double", odds).withColumn("metadata_score", metadata)
    found = found.withColumn("quality", chance(a * F.col("content_score") + b * F.col("metadata_score") + c))
    return found.withColumns({name: chance(F.col(name)) for name in ("content_score", "metadata_score")}).withColumn(
        "accepted", F.col("quality") >= least)
