"""Exact numbers of byte-level BPE tokens, also for texts of any length.

A huge text is encoded in overlapping windows. Two windows are joined where both
have a token boundary that no text on either side could move: at white space
after a character that is none, since no token of the vocabulary's split pattern
reaches across it. Where an overlap holds no such place, it is widened.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gradeframe.llm import bytebpe
from gradeframe.llm.columns import derive
from gradeframe.llm.sentencepieces import read_model

WINDOW_BYTES = 1 << 16
OVERLAP_BYTES = 1 << 10

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _boundaries(encoder: bytebpe.Encoder, data: bytes, start: int, stop: int) -> np.ndarray:
    """Byte positions in ``data`` where the tokens of one window end."""
    ids = bytebpe.ids(encoder, data[start:stop].decode())
    return start + np.cumsum([len(t) for t in encoder.fast.decode_tokens_bytes(ids.tolist())], dtype=np.int64)


def _letter_start(data: bytes, at: int) -> int:
    while 0 < at < len(data) and data[at] & 0xC0 == 0x80:
        at -= 1
    return at


def count_windows(encoder: bytebpe.Encoder, data: bytes, window: int = WINDOW_BYTES,
                  overlap: int = OVERLAP_BYTES) -> int:
    """Tokens of the UTF-8 text ``data``, encoded window by window."""
    codes = np.frombuffer(data, np.uint8)
    done, begin, total = 0, 0, 0  # tokens up to byte ``done`` are counted; the left window begins at ``begin``
    end = _letter_start(data, window)
    left = _boundaries(encoder, data, begin, end)
    while end < len(data):
        shared = overlap
        while True:
            after = _letter_start(data, max(done, end - shared))
            stop = _letter_start(data, after + max(window, 2 * shared))
            right = _boundaries(encoder, data, after, stop)
            common = np.intersect1d(left, right, assume_unique=False)
            common = common[(common > max(done, after)) & (common < end)]
            common = common[_SPACE[codes[common]] & ~_SPACE[codes[common - 1]] & (codes[common - 1] < 128)]
            if len(common):
                break
            if after == done:  # the whole left window holds no safe place: encode it anew, twice as long
                end = _letter_start(data, min(len(data), done + 2 * (end - done)))
                left = _boundaries(encoder, data, done, end)
                if end == len(data):
                    return total + len(left)
            shared *= 2
        place = int(common[-1])
        total += int(np.count_nonzero((left > done) & (left <= place)))
        done, end, left = place, stop, right
    return total + int(np.count_nonzero(left > done))


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """Add ``n_bytes`` (of UTF-8) and ``n_tokens``, without start or end tokens.

    Null counts as the empty text, which has none. Columns with these names are
    replaced; rows are neither merged nor dropped.
    """
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(read_model(spark, tokenizer_path).decode())

    def work(texts: pa.Array) -> dict[str, object]:
        encoder, sizes, counts = bytebpe.load(model.value), [], []
        for one in texts.to_pylist():
            data = (one or "").encode()
            sizes.append(len(data))
            counts.append(count_windows(encoder, data) if len(data) > WINDOW_BYTES else
                          len(bytebpe.ids(encoder, one)) if one else 0)
        return {"n_bytes": sizes, "n_tokens": counts}

    return derive(docs, text, "n_bytes bigint, n_tokens bigint", work)
