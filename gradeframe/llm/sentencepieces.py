"""SentencePiece ids of whole texts, and the texts that they decode to.

Where no piece reaches across the marker before a word, a word has the same ids
wherever it stands. Each task keeps a table of the distinct words that it has
met: a word is segmented once, and the ids of a text are read off by position.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from gradeframe.llm.columns import derive

MARKER = "▁"
TABLE_WORDS = 400_000
CALL_WORDS = 500

#: White space before a space: the two may form a piece of their own.
_RUNS = [chr(c) + " " for c in (*range(9, 14), *range(28, 33), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028,
                                0x2029, 0x202F, 0x205F, 0x3000)]


def read_model(spark: SparkSession, path: str) -> bytes:
    """The bytes of a small file, read by Spark from any store it can reach."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").head()[0])


class PieceTable:
    """Encodes texts exactly as the library does, by way of their distinct words.

    The table starts anew beyond ``limit`` words; that bounds its memory and
    changes no result.
    """

    def __init__(self, model: bytes, limit: int = TABLE_WORDS):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.limit = limit
        pieces = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        self.opens = np.array([p.startswith(MARKER) for p in pieces])
        #: Whether words can be told apart at all under this model.
        self.separable = (not any(MARKER in p.lstrip(MARKER) for p in pieces)
                          and self.library.decode(self.library.encode("a  b")) == "a  b")
        self._clear()

    def _clear(self) -> None:
        self.rows: dict[str, int] = {}
        self.ids, self.bounds = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def plain(self, text: str) -> bool:
        """Whether each space in ``text`` ends one word and begins the next."""
        return (self.separable and text[0] != " " and text[-1] != " " and MARKER not in text
                and "\0" not in text and not any(run in text for run in (_RUNS[:10] if text.isascii() else _RUNS)))

    def _segment(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words and the number of each; many words share a call."""
        ids, sizes = [], []
        for k in range(0, len(words), CALL_WORDS):
            some = words[k:k + CALL_WORDS]
            found = np.array(self.library.encode(" ".join(some)), np.int32)
            starts = np.flatnonzero(self.opens[found])
            if len(starts) != len(some):  # a rule of the model changed the words: take them one by one
                each = [np.array(self.library.encode(w), np.int32) for w in some]
                found, counts = np.concatenate(each), np.array([len(x) for x in each])
            else:
                counts = np.diff(starts, append=len(found))
            ids.append(found)
            sizes.append(counts)
        return np.concatenate(ids), np.concatenate(sizes)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        split = {k: text.split(" ") for k, text in enumerate(texts) if text and self.plain(text)}
        words = [word for parts in split.values() for word in parts]
        if len(self.rows) > self.limit:
            self._clear()
        if new := list(set(words).difference(self.rows)):
            ids, sizes = self._segment(new)
            self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
            self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(sizes)])
            self.ids = np.concatenate([self.ids, ids])
        rows = np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))
        starts = self.bounds[rows]
        sizes = self.bounds[rows + 1] - starts
        before = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(starts - before[:-1], sizes) + np.arange(before[-1])]
        ends = before[np.cumsum([0, *map(len, split.values())])]
        joined = dict(zip(split, (ids[a:b] for a, b in zip(ends[:-1], ends[1:]))))
        return [joined[k] if k in joined else np.array(self.library.encode(text), np.int32)
                for k, text in enumerate(texts)]


@lru_cache(maxsize=2)
def _table(model: bytes) -> PieceTable:
    return PieceTable(model)


def encode(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Add ``ids`` (with the end id last, no start id) and ``decoded``, the text
    that the library decodes them to.

    Null counts as the empty text, which has the end id alone. Repeated rows stay
    as they are; columns already named ``ids`` or ``decoded`` are replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_model(docs.sparkSession, model_path))

    def work(texts: pa.Array) -> dict[str, object]:
        table = _table(model.value)
        end = np.array([table.library.eos_id()], np.int32)
        found = [np.concatenate([ids, end]) for ids in table.encode([t or "" for t in texts.to_pylist()])]
        bounds = np.cumsum([0, *map(len, found)]).astype(np.int32)
        return {"ids": pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(found))),
                "decoded": [table.library.decode(ids.tolist()) for ids in found]}

    return derive(docs, text, "ids array<int>, decoded string", work)
