"""Near copies by weighted Jaccard similarity of word shingles.

Shingles of five words are weighted by TF-IDF. Improved consistent weighted
sampling draws from each text a fixed number of samples, two of which agree as
often as the texts are similar. Bands of samples form buckets. Within a bucket
each text is first compared with a few leaders: the one closest to the rest of
the bucket, and those of the finer buckets that further bands give. This joins
most copies. A text that differs from its leader goes into new buckets, by samples
of what sets the two apart, and meets new leaders there. So copies find each other
among any number of texts made from one template, and each text is compared with
a few others only. Pairs count only once their exact similarity is known.

Sampling can miss a pair. So at the end the rarest shingles of all texts are put
together: similar texts must share one of them. Texts that do, and are still in
different classes, are compared unless their weights rule it out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeframe.llm.columns import derive
from gradeframe.llm.rows import keep_rows
from gradeframe.llm.store import stored
from gradeframe.llm.textbytes import mix, shingles, slices, word_hashes
from gradeframe.operators.identity import connected_components

BANDS, BAND_SAMPLES = 12, 4
SIMILARITY = 0.8
DEPTH = 3

#: How often texts that differ from their leaders meet new ones, and by how many samples: of what only the text has,
#: and of what only the leader has.
ROUNDS = 1
OWN_SAMPLES, MISSING_SAMPLES = 16, 4

#: Sums of weights can be off by this share.
ROUNDING = 1e-4

#: Shingles are counted in so many slots; a share of documents below RARE counts as RARE.
SLOT_BITS = 18
RARE = 0.005
#: How much more the rarest shingles weigh than one that all documents have.
IDF_RANGE = 0.2

_DRAW_BITS = 16


@dataclass(frozen=True)
class ShingleWeights:
    """Inverse document frequency and number of documents by slot."""

    by_slot: np.ndarray
    documents: np.ndarray

    def profile(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct shingles of one text in order, and their weights."""
        found, counts = np.unique(shingles(words), return_counts=True)
        return found, (1 + np.log(counts)) * self.by_slot[found >> np.uint64(64 - SLOT_BITS)]

    def rarest(self, words: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, float]:
        """The rarest shingles of one text, one of which each text that is at least so similar shares; the greatest
        weight that a text can have if it shares this shingle and no rarer one; and the weight of the text itself."""
        found, weights = self.profile(words)
        order = np.lexsort((found, self.documents[found >> np.uint64(64 - SLOT_BITS)]))
        left = np.cumsum(weights[order][::-1], dtype=np.float64)[::-1]
        used = np.count_nonzero(left >= least * left[0] * (1 - ROUNDING))
        return found[order[:used]], (left[:used] * (1 + 1 / least) - left[0]) * (1 + ROUNDING) + ROUNDING * left[0], left[0]


def shingle_weights(docs: DataFrame, text: str) -> ShingleWeights:
    """Count in how many documents the shingles of each slot occur, over all rows.

    Rare shingles share slots, which adds about the same to every slot; the mean
    is taken off. The table has a fixed size, whatever the size of the input.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, rows = np.zeros(1 << SLOT_BITS, np.int64), 0
        for batch in batches:
            rows += len(batch)
            for start, stop in slices(batch.column(0)):
                words, bounds = word_hashes(batch.column(0).slice(start, stop - start))
                found = [np.unique(shingles(words[a:b])) for a, b in zip(bounds[:-1], bounds[1:]) if b > a]
                if found:
                    slots += np.bincount((np.concatenate(found) >> np.uint64(64 - SLOT_BITS)).astype(np.int64),
                                         minlength=len(slots))
        used = np.flatnonzero(slots)
        yield pa.RecordBatch.from_arrays([pa.array([-1, *used], pa.int32()), pa.array([rows, *slots[used]], pa.int64())],
                                         ["slot", "documents"])

    table = docs.select(F.col(text).cast("string")).mapInArrow(count, "slot int, documents bigint").groupBy("slot").agg(
        F.sum("documents").alias("documents")).toPandas()
    total = max(1, int(table.loc[table.slot == -1, "documents"].sum()))
    table = table[table.slot >= 0]
    slots = np.zeros(1 << SLOT_BITS)
    slots[table.slot] = table.documents
    share = np.clip((slots - slots.mean()) / total, RARE, 1)
    return ShingleWeights((1 + IDF_RANGE * np.log(share) / np.log(RARE)).astype(np.float32), slots.astype(np.int32))


@lru_cache(maxsize=1)
def _draws() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random numbers of the sampling scheme: rate, logarithm of the level, and shift."""
    rng = np.random.default_rng(20)
    size = 1 << _DRAW_BITS
    return (rng.gamma(2, 1, size).astype(np.float32), np.log(rng.gamma(2, 1, size)).astype(np.float32),
            rng.random(size, np.float32))


def sample(found: np.ndarray, weights: np.ndarray, starts: np.ndarray, samples: int) -> np.ndarray:
    """``samples`` consistent weighted samples of each text; ``starts``: where its shingles start."""
    rate, level, shift = _draws()
    logs, sizes = np.log(weights).astype(np.float32), np.diff(starts, append=len(found))
    out = np.zeros((len(starts), samples), np.uint64)
    factors = mix(np.arange(1, samples + 1, dtype=np.uint64)) | np.uint64(1)
    for k in range(samples):
        draw = ((found * factors[k]) >> np.uint64(64 - _DRAW_BITS)).astype(np.int32)
        r = rate[draw]
        step = np.floor(logs / r + shift[draw])
        cost = level[draw] - r * (step - shift[draw] + 1)
        least = np.minimum.reduceat(cost, starts)
        hits = np.flatnonzero(cost == np.repeat(least, sizes))
        first = hits[np.searchsorted(hits, starts)]
        out[:, k] = mix(found[first] + step[first].astype(np.int64).astype(np.uint64))
    return out


def _bands(texts: pa.Array, weigh: ShingleWeights) -> list[np.ndarray]:
    """The bucket of each band for each text; none for a text without words."""
    words, bounds = word_hashes(texts)
    profiles = [weigh.profile(words[a:b]) for a, b in zip(bounds[:-1], bounds[1:]) if b > a]
    none = np.zeros(0, np.int64)
    if not profiles:
        return [none] * len(texts)
    starts = np.cumsum([0, *(len(p[0]) for p in profiles[:-1])])
    drawn = sample(np.concatenate([p[0] for p in profiles]), np.concatenate([p[1] for p in profiles]), starts,
                   BANDS * BAND_SAMPLES).reshape(len(profiles), BANDS, BAND_SAMPLES)
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(profiles), 1))
    for k in range(BAND_SAMPLES):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + drawn[:, :, k])
    rows = iter(keys.astype(np.int64))
    return [next(rows) if b > a else none for a, b in zip(bounds[:-1], bounds[1:])]


def similarity(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two profiles."""
    _, a, b = np.intersect1d(left[0], right[0], assume_unique=True, return_indices=True)
    shared = np.minimum(left[1][a], right[1][b]).sum()
    total = left[1].sum() + right[1].sum() - shared
    return float(shared / total) if total else 0.0


def apart(leader: np.ndarray, other: np.ndarray) -> list[int]:
    """Samples of the shingles that only one of two texts has. Two texts that are
    alike, but not like the leader, differ from it in much the same way."""
    keys = []
    for only, count, side in ((np.setdiff1d(other, leader, True), OWN_SAMPLES, 1), (np.setdiff1d(leader, other, True), MISSING_SAMPLES, 2)):
        for k in range(count if len(only) else 1):
            salt = np.uint64(side * 64 + k)
            keys.append(int(mix(only ^ mix(salt[None])).min() ^ salt if len(only) else salt) - (1 << 63))
    return keys


def _runs_of_bands(depth: int) -> Column:
    """A key for each run of ``depth`` bands, the first following the last."""
    def key(_: Column, start: Column) -> Column:
        return F.xxhash64(start, *[F.element_at("bands", ((start + k) % BANDS + 1).cast("int")) for k in range(depth)],
                          F.lit(depth))

    return F.transform("bands", key)


def _entries(sketches: DataFrame, depths: range) -> DataFrame:
    """``text_id``, ``bucket`` and its ``members`` for each text in each bucket that it shares.

    A text stands in a bucket for each band, and in finer ones for longer runs of bands.
    """
    distinct = sketches.groupBy("text_id").agg(F.first("bands").alias("bands")).where(F.size("bands") > 0)
    entries = distinct.select("text_id", F.explode(F.concat(*[_runs_of_bands(d) for d in depths])).alias("bucket"))
    return stored(entries.withColumn("members", F.count(F.lit(1)).over(Window.partitionBy("bucket"))).where("members > 1"))


def _leaders(shared: DataFrame) -> DataFrame:
    """Pairs of each text and the first leader of each of its buckets."""
    closeness = shared.groupBy("text_id").agg(F.sum("members").alias("closeness"))
    ranked = shared.join(closeness, "text_id")
    leaders = ranked.groupBy("bucket").agg(F.max(F.struct("closeness", "text_id"))["text_id"].alias("leader"))
    return shared.join(leaders, "bucket").where("text_id != leader").select("leader", "text_id").distinct()


def _new_leaders(compared: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs of a new leader and a text of another class that both differ from an
    earlier leader in a like way. The earlier one is compared with the new ones too,
    so that it can meet texts like itself in the next round."""
    classes = labels.select(F.col("node").alias("text_id"), "label")
    apart = compared.where("not alike").join(classes, "text_id", "left").withColumn("class", F.coalesce("label", "text_id"))
    apart = apart.drop("label").join(classes.withColumnRenamed("text_id", "leader"), "leader", "left").where(
        F.col("class") != F.coalesce("label", "leader"))
    entries = apart.select(F.explode("apart").alias("apart"), "leader", "text_id", "class").select(
        F.xxhash64("leader", "apart").alias("bucket"), "text_id", "class", F.col("leader").alias("earlier"))
    leaders = entries.groupBy("bucket").agg(
        F.min(F.struct(F.xxhash64("text_id"), "text_id", "class", "earlier")).alias("first"), F.min("class").alias("low"),
        F.max("class").alias("high")).where("low != high").select(
            "bucket", F.col("first.text_id").alias("leader"), F.col("first.class").alias("leader_class"), F.col("first.earlier").alias("earlier"))
    met = entries.drop("earlier").join(leaders, "bucket").where("class != leader_class").select("leader", "text_id")
    return met.unionByName(leaders.select("leader", F.col("earlier").alias("text_id"))).distinct()


def _classes(links: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """``node`` and ``label`` of all linked texts; ``labels`` has the classes of earlier links."""
    edges = links.where("alike").select(F.col("leader").alias("src"), F.col("text_id").alias("dst"))
    if labels is not None:
        edges = edges.unionByName(labels.where("node != label").select(F.col("node").alias("src"), F.col("label").alias("dst")))
    edges = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return connected_components(edges.select(F.col("src").alias("node")), edges)


def _rare_shingles(texts: DataFrame, weigh: Broadcast, least: float) -> DataFrame:
    """``shingle``, ``text_id``, ``weight`` of the text and ``reach`` for the rarest shingles of each text.

    Two texts that are similar enough have one of these in common, and neither weighs
    more than the other's reach there: the rarest shingle that they share leaves both
    of them enough weight in commoner ones.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for start, stop in slices(batch.column(1)):
                words, bounds = word_hashes(batch.column(1).slice(start, stop - start))
                parts = []
                for name, a, b in zip(batch.column(0).slice(start, stop - start).to_pylist(), bounds[:-1], bounds[1:]):
                    if b > a and name not in seen:
                        seen.add(name)
                        parts.append((name, *weigh.value.rarest(words[a:b], least)))
                if parts:
                    sizes = [len(p[1]) for p in parts]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.concatenate([p[1] for p in parts]).astype(np.int64)),
                        pa.array(np.repeat(np.array([p[0] for p in parts], np.int64), sizes)),
                        pa.array(np.repeat(np.array([p[3] for p in parts], np.float32), sizes)),
                        pa.array(np.concatenate([p[2] for p in parts]).astype(np.float32))],
                        ["shingle", "text_id", "weight", "reach"])

    return texts.select("text_id", "text").mapInArrow(run, "shingle bigint, text_id bigint, weight float, reach float")


def _shared_by_several(entries: DataFrame, column: str) -> DataFrame:
    """The entries of those shingles that have several values of the column."""
    same = Window.partitionBy("shingle")
    return entries.withColumn("several", F.min(column).over(same) != F.max(column).over(same)).where("several").drop("several")


def _between_classes(entries: DataFrame, labels: DataFrame) -> DataFrame:
    """The entries of those shingles that several classes have, with the ``label`` of the class."""
    classed = entries.join(labels.withColumnRenamed("node", "text_id"), "text_id", "left").withColumn(
        "label", F.coalesce("label", "text_id"))
    return _shared_by_several(classed, "label")


POSSIBLE = "label != other_label and weight <= other_reach and other_weight <= reach"


def _renamed(entries: DataFrame) -> DataFrame:
    """The other side of a join of entries with each other."""
    return entries.select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("text_id", "label", "weight", "reach")])


def _with_partners(entries: DataFrame) -> DataFrame:
    """The entries whose text can be similar enough to one of another class."""
    others = _renamed(entries).withColumnRenamed("shingle", "other_shingle")
    return entries.join(others, F.expr(f"shingle = other_shingle and {POSSIBLE}"), "left_semi")


def _unlinked(entries: DataFrame, only_leaders: bool) -> DataFrame:
    """All pairs of texts of different classes that can be similar enough or, of these,
    the pairs with the text of farthest reach for each shingle."""
    others = entries
    if only_leaders:
        first = F.max(F.struct("reach", "text_id", "label", "weight"))
        others = entries.groupBy("shingle").agg(first.alias("first")).select("shingle", "first.*")
    pairs = entries.join(_renamed(others), "shingle").where(POSSIBLE)
    if not only_leaders:
        pairs = pairs.where("text_id > other_text_id")
    return pairs.select(F.col("other_text_id").alias("leader"), "text_id").distinct()


def likely_texts(keyed: DataFrame, wanted: DataFrame) -> DataFrame:
    """The texts with the ids in ``wanted`` and a few others, found without a shuffle of texts.

    A table of bits, whose size is fixed, tells which ids can be wanted.
    """
    slot = F.expr(f"text_id & {(1 << SLOT_BITS) - 1}")
    bit = F.expr(f"shiftleft(1L, cast(shiftright(text_id, {SLOT_BITS}) & 63 as int))")
    marks = wanted.groupBy(slot.alias("slot")).agg(F.bit_or(bit).alias("marks"))
    return keyed.select("text_id", "text", slot.alias("slot"), bit.alias("bit")).join(F.broadcast(marks), "slot").where(
        "marks & bit != 0").select("text_id", "text")


def _texts(keyed: DataFrame, wanted: DataFrame) -> DataFrame:
    """The texts with the ids in ``wanted``, each once."""
    return stored(likely_texts(keyed, wanted).dropDuplicates(["text_id"]).join(wanted.distinct(), "text_id", "left_semi"))


def _compare(pairs: DataFrame, texts: DataFrame, weigh: Broadcast, least: float, differences: bool = True) -> DataFrame:
    """The pairs with ``alike``: whether their texts are at least so similar, and ``apart`` for those that are not,
    if ``differences`` are asked for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike, samples = [], []
            for start, stop in slices(batch.column(2)):
                part = batch.slice(start, stop - start)
                sides = []
                for column in (2, 3):
                    distinct = part.column(column).dictionary_encode()
                    words, bounds = word_hashes(distinct.dictionary)
                    profiles = [weigh.value.profile(words[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
                    sides.append([profiles[i] for i in distinct.indices.to_pylist()])
                for leader, other in zip(*sides):
                    alike.append(similarity(leader, other) >= least)
                    samples.append([] if alike[-1] or not differences else apart(leader[0], other[0]))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(alike, pa.bool_()), pa.array(
                samples, pa.list_(pa.int64()))], ["leader", "text_id", "alike", "apart"])

    # placed by id once, for both sides
    placed = texts.repartition("text_id")
    both = pairs.join(placed.select(F.col("text_id").alias("leader"), F.col("text").alias("leader_text")), "leader").join(
        placed, "text_id")
    return both.select("leader", "text_id", "leader_text", "text").mapInArrow(
        run, "leader bigint, text_id bigint, alike boolean, apart array<bigint>")


def find_near_copies(docs: DataFrame, least: float = SIMILARITY, doc_id: str = "doc_id", text: str = "text",
                     rounds: int = ROUNDS, every_pair: bool = True) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``class_id``, ``class_size``,
    ``kept`` and ``text_key`` (MD5 of the text).

    Texts linked by similar pairs form a class, named by its smallest ``doc_id``;
    that row stays. Equal texts are in one class, also empty ones; null counts as
    empty. A row without an id stays only where no other has one. Of repeated rows
    one stays. Other columns are not read.

    Texts meet new leaders for so many ``rounds``. Then all pairs of different classes
    that can be similar enough are compared, so that no link between classes is
    missed; without ``every_pair`` this is left out.
    """
    keyed = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    keyed = keyed.withColumn("text_key", F.md5("text")).withColumn("text_id", F.xxhash64("text_key"))
    weigh = docs.sparkSession.sparkContext.broadcast(shingle_weights(keyed, "text"))
    sketches = stored(derive(keyed, "text", "bands array<bigint>", lambda texts: {"bands": _bands(texts, weigh.value)})
                      .select("doc_id", "text_key", "text_id", "bands", F.monotonically_increasing_id().alias("row")))
    pairs = stored(_leaders(_entries(sketches, range(1, DEPTH + 1))))
    texts = _texts(keyed, pairs.select(F.explode(F.array("leader", "text_id")).alias("text_id")))
    compared = stored(_compare(pairs, texts, weigh, least))
    labels = _classes(compared)
    for _ in range(rounds):
        pairs = stored(_new_leaders(compared, labels))
        if pairs.isEmpty():
            break
        compared = stored(_compare(pairs, texts, weigh, least))
        labels = _classes(compared, labels)
    if every_pair:
        entries = _shared_by_several(_rare_shingles(keyed, weigh, least), "text_id").distinct()
        entries = stored(_with_partners(stored(_between_classes(entries, labels))).drop("label").distinct())
        texts = _texts(keyed, entries.select("text_id"))
        for only_leaders in (True, False):
            pairs = stored(_unlinked(_between_classes(entries, labels), only_leaders))
            labels = _classes(stored(_compare(pairs, texts, weigh, least, differences=False)), labels)
    classed = sketches.drop("bands").join(labels.withColumnRenamed("node", "text_id"), "text_id", "left").withColumn(
        "class", F.coalesce("label", "text_id"))
    classes = classed.groupBy("class").agg(
        F.count(F.lit(1)).alias("class_size"),
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first")).where("class_size > 1")
    alone = F.col("class_size").isNull()
    return classed.join(classes, "class", "left").select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).cast("bigint").alias("class_size"),
        (alone | (F.col("row") == F.col("first.row"))).alias("kept"), "text_key")


def drop_near_copies(docs: DataFrame, least: float = SIMILARITY, doc_id: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """``docs`` with one row of each class of near copies, all its columns unchanged."""
    found = find_near_copies(docs, least, doc_id, text).withColumnRenamed("text_key", "digest")
    return keep_rows(docs, found, doc_id, F.md5(F.coalesce(F.col(text).cast("string"), F.lit(""))))
