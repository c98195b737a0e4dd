"""Byte-level BPE vocabularies in the ``tokenizers`` JSON format.

The ids are those of the ``tokenizers`` library. They are computed by
``tiktoken``, which is several times as fast and merges by rank: this is the
same order where each merge has made the next free id, which is checked. Texts
that ``tiktoken`` refuses, such as those with a million spaces in a row, go to the
``tokenizers`` library itself.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How this kind of vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the file, and its byte."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(rest)}


@dataclass(frozen=True)
class Encoder:
    fast: tiktoken.Encoding
    model: str


@lru_cache(maxsize=1)
def _library(model: str) -> Tokenizer:
    return Tokenizer.from_str(model)


@lru_cache(maxsize=2)
def load(model: str) -> Encoder:
    """The encoder for the text of a tokenizer file. Special strings inside a
    text become their special ids, as that library does by default."""
    spec = json.loads(model)
    vocab, merges, letters = spec["model"]["vocab"], spec["model"]["merges"], byte_letters()
    pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
    if spec["model"]["type"] != "BPE" or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel" or any(
            vocab["".join(pair)] != 256 + k for k, pair in enumerate(pairs)):
        raise ValueError("not a byte-level BPE file whose ids follow the order of its merges")
    if spec["pre_tokenizer"].get("add_prefix_space"):
        raise ValueError("files that put a space before each text are not supported")
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i for token, i in vocab.items() if token not in special}
    return Encoder(tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special), model)


def ids(encoder: Encoder, text: str) -> np.ndarray:
    try:
        return encoder.fast.encode_to_numpy(text, allowed_special="all", disallowed_special=())
    except ValueError:
        return np.array(_library(encoder.model).encode(text, add_special_tokens=False).ids, np.uint32)
