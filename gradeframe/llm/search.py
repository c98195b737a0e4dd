"""Exact top-k search by BM25 with block-max pruning and whole texts as queries.

Documents are indexed shard by shard, each shard within a task. A shard's
documents lie in blocks of similar ones, and each block keeps the highest score
that a term can add in it. As in WAND, a block is opened for a query only if these
maxima together reach the lowest score among the best k so far; the most promising
blocks are opened first, to raise that score. Term statistics cover all documents,
so scores from different shards compare, and merging the shards' lists is exact.

Many queries are put to a shard at once. Terms that many of its documents have form
a dense matrix, the others have postings. Sums over both are in part of single
precision: they only tell which documents can be among the best k, and the scores
of those are then computed exactly.

Documents come in waves, each several times as large as all before it together.
The k-th best match of the earlier waves is the bar for the next one: no shard
reports, or opens blocks for, what cannot pass it. So the number of matches that
are reported for a query hardly depends on the number of shards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradeframe.llm.store import stored
from gradeframe.llm.textbytes import slices, word_hashes

K1, B = 1.2, 0.75
SHARD_POSTINGS = 4_000_000
BLOCK_DOCUMENTS = 32

#: Queries go to the tasks in groups with about so many terms, and to a shard in batches of about so many additions.
TERMS_AT_ONCE = 4_000_000
ADDITIONS_AT_ONCE = 1_000_000

#: Terms that a larger share of a shard's documents have are in its dense matrix.
DENSE_SHARE = 0.06

#: The first wave has at most so many documents, in so many tasks; with each wave their number grows by WAVE_GROWTH.
FIRST_DOCUMENTS, FIRST_TASKS = 16_384, 4
WAVE_GROWTH = 8

#: Stands for the whole table in the term statistics.
ALL = 0


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each distinct word of each text: the text's row, the term, its count; and all texts' lengths."""
    words, bounds = word_hashes(texts)
    each = [np.unique(words[a:b], return_counts=True) for a, b in zip(bounds[:-1], bounds[1:])]
    rows = np.repeat(np.arange(len(each)), [len(t) for t, _ in each])
    if not each:
        return rows, words, rows, np.diff(bounds)
    return rows, np.concatenate([t for t, _ in each]), np.concatenate([n for _, n in each]), np.diff(bounds)


def term_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``term``, ``documents`` (that contain it) and ``words``; the row of the term
    ``ALL`` has the numbers of all documents and words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0)
            parts = [_terms(column.slice(a, b - a)) for a, b in slices(column)]
            if not parts:
                continue
            terms, documents = np.unique(np.concatenate([p[1] for p in parts]), return_counts=True)
            total = int(sum(p[3].sum() for p in parts))
            yield pa.RecordBatch.from_arrays([
                pa.array(np.append(terms.astype(np.int64), ALL)), pa.array(np.append(documents, len(batch))),
                pa.array(np.append(np.zeros(len(terms), np.int64), total))], ["term", "documents", "words"])

    found = docs.select(F.col(text).cast("string")).mapInArrow(count, "term bigint, documents bigint, words bigint")
    return found.groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("words").alias("words"))


def weighted_terms(queries: DataFrame, statistics: DataFrame, documents: int) -> DataFrame:
    """``query_id``, ``term`` and ``weight`` of all distinct terms of each query text.

    ``queries`` has ``query_id`` and ``text``. Terms that no document has are left
    out. Texts with the same id make up one query.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1)):
                rows, terms, _, _ = _terms(batch.column(1).slice(a, b - a))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a).take(pa.array(rows)),
                                                  pa.array(terms.astype(np.int64))], ["query_id", "term"])

    words = queries.select(F.col("query_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        split, "query_id bigint, term bigint").distinct()
    weight = F.log(1 + (documents - F.col("documents") + 0.5) / (F.col("documents") + 0.5))
    return words.join(statistics, "term").select("query_id", "term", weight.alias("weight"))


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of all ranges that begin at ``starts``, one range after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Queries:
    """Queries with their terms, as places in ``vocabulary``, and the weights of these.

    Queries with the same commonest term, mostly of one language, stand together:
    they open the same blocks.
    """

    def __init__(self, queries: np.ndarray, terms: np.ndarray, weights: np.ndarray):
        self.vocabulary, places = np.unique(terms, return_inverse=True)
        self.rarity = np.zeros(len(self.vocabulary))
        self.rarity[places] = weights
        order = np.argsort(queries, kind="stable")
        ids, starts = np.unique(queries[order], return_index=True)
        bounds = np.append(starts, len(queries))
        together = np.argsort(commonest(bounds, places[order], self.rarity), kind="stable")
        sizes = np.diff(bounds)[together]
        order = order[_spread(starts[together], sizes)]
        self.ids, self.bounds = ids[together], np.append(0, np.cumsum(sizes))
        self.terms, self.weights = places[order].astype(np.int32), weights[order]


def commonest(bounds: np.ndarray, terms: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """For each range of ``terms`` the place of its commonest term, when all are in order of rarity."""
    place = np.empty(len(rarity) + 1, np.int64)
    place[np.argsort(rarity, kind="stable")] = np.arange(len(rarity))
    place[-1] = len(rarity)
    lead = np.minimum.reduceat(place[np.append(terms, len(rarity))], bounds[:-1]) if len(bounds) > 1 else bounds[:0]
    return np.where(np.diff(bounds) > 0, lead, len(rarity))


class Shard:
    """An index of some documents for the vocabulary of the queries.

    ``rows`` (in order), ``terms`` and ``impacts`` have an entry for each term of each
    document. ``rarity`` is the weight of each term in the vocabulary.
    """

    def __init__(self, doc_ids: np.ndarray, rows: np.ndarray, terms: np.ndarray, impacts: np.ndarray, rarity: np.ndarray):
        bounds = np.searchsorted(rows, np.arange(len(doc_ids) + 1))
        sizes = np.diff(bounds)
        order = np.lexsort((sizes, commonest(bounds, terms, rarity)))
        at = _spread(bounds[:-1][order], sizes[order])
        self.doc_ids, self.terms, self.impacts = doc_ids[order], terms[at], impacts[at]
        self.bounds = np.append(0, np.cumsum(sizes[order]))
        self.blocks, self.block_of = -(-len(doc_ids) // BLOCK_DOCUMENTS), np.arange(len(doc_ids)) // BLOCK_DOCUMENTS
        rows = np.repeat(np.arange(len(doc_ids)), sizes[order])
        counts = np.bincount(terms, minlength=len(rarity))
        common = np.flatnonzero(counts > DENSE_SHARE * len(doc_ids))
        self.column = np.full(len(rarity), -1, np.int32)
        self.column[common] = np.arange(len(common))
        inside = self.column[self.terms] >= 0
        self.dense = np.zeros((len(common), self.blocks * BLOCK_DOCUMENTS), np.float32)
        self.dense[self.column[self.terms[inside]], rows[inside]] = self.impacts[inside]
        self.dense_highest = self.dense.reshape(len(common), self.blocks, BLOCK_DOCUMENTS).max(2)
        others = np.flatnonzero(~inside)
        others = others[np.argsort(self.terms[others], kind="stable")]
        self.rare_rows, self.rare_impacts = rows[others], self.impacts[others]
        # postings of one term in one block lie together, as an entry
        keys = self.terms[others].astype(np.int64) * self.blocks + self.rare_rows // BLOCK_DOCUMENTS
        opens = np.flatnonzero(np.diff(keys, prepend=-1))
        self.entry_starts, self.entry_sizes = opens, np.diff(np.append(opens, len(keys)))
        self.entry_blocks = keys[opens] % self.blocks if len(keys) else keys
        self.highest = np.maximum.reduceat(self.rare_impacts, opens) if len(keys) else self.rare_impacts
        self.counts = np.bincount(keys[opens] // max(self.blocks, 1), minlength=len(rarity))
        self.starts = np.cumsum(self.counts) - self.counts
        #: how far a sum of single precision can be off, as a share of it
        self.margin = (len(common) + 16) * 2.0 ** -23
        #: pairs of a query and a block: those that were opened, and all
        self.opened = self.asked = 0

    def _exact(self, rows: np.ndarray, weight_of: np.ndarray) -> np.ndarray:
        """The scores of the documents in ``rows`` for a query with these weights."""
        sizes = self.bounds[rows + 1] - self.bounds[rows]
        at = _spread(self.bounds[rows], sizes)
        return np.bincount(np.repeat(np.arange(len(rows)), sizes), weight_of[self.terms[at]] * self.impacts[at], len(rows))

    def top(self, queries: Queries, k: int, bar_scores: np.ndarray, bar_ids: np.ndarray
            ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, document and score of the best ``k`` documents for each query,
        other than the one with the query's id; of equal scores the smaller id comes
        first. Only documents that come before the query's bar, a score and an id, count."""
        work = np.add.reduceat(self.counts[queries.terms], queries.bounds[:-1]) + len(self.doc_ids)
        edges = np.append(np.unique((np.cumsum(work) - work) // ADDITIONS_AT_ONCE, return_index=True)[1], len(work))
        out = [part for first, last in zip(edges[:-1], edges[1:])
               for part in self._batch(queries, first, last, k, bar_scores, bar_ids)]
        if not out:
            return queries.ids[:0], self.doc_ids[:0], self.impacts[:0]
        return tuple(np.concatenate(column) for column in zip(*out))

    def _batch(self, queries: Queries, first: int, last: int, k: int, bar_scores: np.ndarray, bar_ids: np.ndarray
               ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The answers to the queries from ``first`` to ``last``."""
        part = slice(queries.bounds[first], queries.bounds[last])
        who = np.repeat(np.arange(last - first), np.diff(queries.bounds[first:last + 1]))
        terms, weights = queries.terms[part], queries.weights[part]
        column = self.column[terms]
        inside = column >= 0
        common = np.zeros((last - first, len(self.dense)), np.float32)
        common[who[inside], column[inside]] = weights[inside]
        sizes = self.counts[terms[~inside]]
        entries = _spread(self.starts[terms[~inside]], sizes)
        asking, weight = np.repeat(who[~inside], sizes), np.repeat(weights[~inside], sizes)
        limits = common @ self.dense_highest + np.bincount(
            asking * self.blocks + self.entry_blocks[entries], weight * self.highest[entries],
            (last - first) * self.blocks).reshape(last - first, -1)

        # the best blocks of each query come first: their k-th best document raises its bar
        weight_of, least = np.zeros(len(queries.vocabulary)), np.maximum(bar_scores[first:last], 0)
        several = min(-(-(k + 1) // BLOCK_DOCUMENTS), self.blocks)
        for query, best in enumerate(np.argpartition(-limits, several - 1, axis=1)[:, :several]):
            mine = slice(queries.bounds[first + query], queries.bounds[first + query + 1])
            weight_of[queries.terms[mine]] = queries.weights[mine]
            rows = (best[:, None] * BLOCK_DOCUMENTS + np.arange(BLOCK_DOCUMENTS)).ravel()
            rows = rows[rows < len(self.doc_ids)]
            scores = self._exact(rows, weight_of)[self.doc_ids[rows] != queries.ids[first + query]]
            weight_of[queries.terms[mine]] = 0
            if len(scores) >= k:
                least[query] = max(least[query], np.partition(scores, len(scores) - k)[-k])

        least *= 1 - 2 * self.margin
        opened = (limits * (1 + 2 * self.margin) >= least[:, None]) & (limits > 0)
        self.opened, self.asked = self.opened + np.count_nonzero(opened), self.asked + opened.size
        blocks = np.flatnonzero(opened.any(0))
        place = np.zeros(self.blocks, np.int64)
        place[blocks] = np.arange(len(blocks))
        rows = (blocks[:, None] * BLOCK_DOCUMENTS + np.arange(BLOCK_DOCUMENTS)).ravel()
        inside = opened[asking, self.entry_blocks[entries]]
        entries, asking, weight = entries[inside], asking[inside], weight[inside]
        sizes = self.entry_sizes[entries]
        at = _spread(self.entry_starts[entries], sizes)
        moved = (place[self.entry_blocks[entries]] - self.entry_blocks[entries]) * BLOCK_DOCUMENTS
        cells = np.repeat(asking * len(rows) + moved, sizes) + self.rare_rows[at]
        sums = common @ self.dense[:, rows] + np.bincount(
            cells, np.repeat(weight, sizes) * self.rare_impacts[at], (last - first) * len(rows)).reshape(last - first, -1)
        own = np.flatnonzero(np.isin(self.doc_ids, queries.ids[first:last]) & opened.any(0)[self.block_of])
        same, mine = np.nonzero(queries.ids[first:last, None] == self.doc_ids[own])
        sums[same, place[self.block_of[own[mine]]] * BLOCK_DOCUMENTS + own[mine] % BLOCK_DOCUMENTS] = 0
        for query in np.flatnonzero(np.count_nonzero(sums >= least[:, None], axis=1) > 4 * k):
            best = np.partition(sums[query], sums.shape[1] - k)[-k]
            least[query] = max(least[query], best * (1 - 4 * self.margin))
        chosen, found = np.nonzero((sums >= least[:, None]) & (sums > 0))
        inside = opened[chosen, rows[found] // BLOCK_DOCUMENTS]
        chosen, found = chosen[inside], rows[found[inside]]
        places = np.searchsorted(chosen, np.arange(last - first + 1))
        for query in np.flatnonzero(np.diff(places)):
            mine = slice(queries.bounds[first + query], queries.bounds[first + query + 1])
            weight_of[queries.terms[mine]] = queries.weights[mine]
            documents = found[places[query]:places[query + 1]]
            scores, names = self._exact(documents, weight_of), self.doc_ids[documents]
            weight_of[queries.terms[mine]] = 0
            bar, bar_id = bar_scores[first + query], bar_ids[first + query]
            good = (names != queries.ids[first + query]) & ((scores > bar) | ((scores == bar) & (names < bar_id)))
            names, scores = names[good], scores[good]
            best = np.lexsort((names, -scores))[:k]
            yield np.full(len(best), queries.ids[first + query]), names[best], scores[best]


def _answers(sent: Broadcast, bars: Broadcast, mean_words: float, k: int
             ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """What a task does: index its documents, shard by shard, and put all queries to each shard."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = sent.value
        vocabulary = queries.vocabulary
        bar_scores, bar_ids = np.full(len(queries.ids), -np.inf), np.zeros(len(queries.ids), np.int64)
        known, scores, names = bars.value
        order = np.argsort(queries.ids)
        at = order[np.searchsorted(queries.ids, known, sorter=order)]
        bar_scores[at], bar_ids[at] = scores, names

        def answer(parts: list[tuple]) -> pa.RecordBatch:
            before = np.cumsum([0, *(len(p[0]) for p in parts[:-1])])
            shard = Shard(np.concatenate([p[0] for p in parts]),
                          np.concatenate([p[1] + n for p, n in zip(parts, before)]),
                          np.concatenate([p[2] for p in parts]), np.concatenate([p[3] for p in parts]), queries.rarity)
            parts.clear()
            return pa.RecordBatch.from_arrays([pa.array(c) for c in shard.top(queries, k, bar_scores, bar_ids)],
                                              ["query_id", "doc_id", "score"])

        parts, postings = [], 0
        for batch in batches if len(vocabulary) else ():
            for a, b in slices(batch.column(1)):
                rows, terms, times, sizes = _terms(batch.column(1).slice(a, b - a))
                terms = terms.astype(np.int64)
                places = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
                asked = vocabulary[places] == terms
                rows, times = rows[asked], times[asked]
                impacts = times * (K1 + 1) / (times + K1 * (1 - B + B * sizes[rows] / mean_words))
                parts.append((batch.column(0).slice(a, b - a).to_numpy(), rows, places[asked].astype(np.int32), impacts))
                postings += len(rows)
                if postings >= SHARD_POSTINGS:
                    yield answer(parts)
                    postings = 0
        if parts:
            yield answer(parts)

    return run


def _waves(documents: int) -> list[tuple[float, float]]:
    """The share of the documents at which each wave begins and ends."""
    ends = [1.0]
    while ends[0] * documents > FIRST_DOCUMENTS:
        ends.insert(0, ends[0] / WAVE_GROWTH)
    return list(zip([0.0, *ends], ends))


def search(docs: DataFrame, query_terms: DataFrame, mean_words: float, k: int = 10, doc_id: str = "doc_id",
           text: str = "text") -> DataFrame:
    """``query_id``, ``rank``, ``doc_id`` and ``score`` of the ``k`` best documents for
    each query; fewer where fewer share a term with it.

    A query does not find the document with its own id. Rows without an id are not
    found. The queries go to all tasks in groups with a bounded number of terms.
    """
    context = docs.sparkSession.sparkContext
    query_terms = stored(query_terms)
    groups = -(-max(1, query_terms.count()) // TERMS_AT_ONCE)
    source = docs.where(F.col(doc_id).isNotNull()).select(
        F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("text"))
    waves = _waves(source.count())
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    results = []
    for group in range(groups):
        rows = query_terms.where(F.pmod(F.xxhash64("query_id"), F.lit(groups)) == group).select(
            "query_id", "term", F.col("weight").cast("double")).toArrow()
        sent = context.broadcast(Queries(*(column.to_numpy() for column in rows.columns)))
        best, bars = None, (np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))
        for number, (start, end) in enumerate(waves):
            wave = source.where((place >= start) & (place < end))
            if number == 0 and len(waves) > 1:
                wave = wave.repartition(FIRST_TASKS)
            found = wave.mapInArrow(_answers(sent, context.broadcast(bars), mean_words, k),
                                    "query_id bigint, doc_id bigint, score double")
            found = found if best is None else found.unionByName(best.drop("rank"))
            best = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            if end < 1:
                best = stored(best)
                last = best.where(F.col("rank") == k).select("query_id", "score", "doc_id").toArrow()
                bars = tuple(column.to_numpy() for column in last.columns)
        results.append(best.select("query_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionByName, results)


def similar_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that best match all terms of each query text."""
    statistics = stored(term_statistics(docs))
    total = statistics.where(F.col("term") == ALL).agg(F.sum("documents"), F.sum("words")).head()
    documents, words = total[0] or 0, total[1] or 0
    terms = weighted_terms(queries, statistics.where(F.col("term") != ALL), documents)
    return search(docs, terms, max(words, 1) / max(documents, 1), k)
