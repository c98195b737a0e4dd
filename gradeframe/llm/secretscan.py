"""Secrets in texts: known patterns, and strings that their surroundings do not explain.

A string near a word such as "credential" is measured by what it adds to the
compressed size of its surroundings. The compressor is primed with the text
around the string and with common identifiers, so names and repetitions cost
next to nothing; what costs about as much as random characters is reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeframe.llm.columns import derive

KINDS = ("assign", "access", "hex", "novel")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")

#: Words that an assignment to a secret contains, and words beside which a string may be one.
ASSIGNED = ("password", "passwd", "secret", "token", "apikey", "api_key")
SENSITIVE = (*ASSIGNED, "passphrase", "credential", "private key", "access key", "bearer", "authorization", "signature")
_SENSITIVE = re.compile("|".join(SENSITIVE), re.IGNORECASE | re.ASCII)
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}")

#: So many characters may lie between a sensitive word and the nearer end of a string that is measured.
REACH = 64
SURROUNDINGS = 2048
BYTES_PER_CHARACTER = 0.55

#: Names that are common in source code and settings.
IDENTIFIERS = """abstract access account address append application argument array assert async attribute auth await
base64 boolean bucket buffer build bytes cache callback catch certificate char class client close code column command
config connection const constructor content context continue cookie count create credential current data database date
debug decode default delete description dict directory document double element else encode encoding encrypt endpoint
entry enum environment error event exception execute export extends false field file filename filter final finally float
format from function generate global handler hash header headers host hostname http https identifier image implements
import include index info init input insert instance integer interface isinstance items iterator java javascript json
key keys lambda length license list load local localhost lock logger login long main manager map message metadata method
module name namespace network node none null number object offset open option options order output override package page
param parameter parse password path pattern payload permission pipeline plugin port position post prefix print private
process project property protected protocol provider proxy public python query queue random range read record region
register release remove repository request resource response result return role root route schema scope script search
secret select self sequence server service session settings shared signature size socket source start state static
status storage stream string struct style subject submit super switch sync system table target task template test text
thread throw timeout timestamp title token true type undefined unique update upload username utf-8 uuid valid value
variable vector version void volatile while width window worker write xml yaml"""


_TITLES = IDENTIFIERS.title().replace(" ", "")


def novelty(candidate: str, before: str, after: str) -> float:
    """Compressed bytes per character that ``candidate`` adds to its surroundings,
    beyond what a repetition of known text of the same length would add."""
    known = f"{IDENTIFIERS} {_TITLES} {after} {before}".encode()
    primed = zstandard.ZstdCompressor(level=3, write_content_size=False, dict_data=zstandard.ZstdCompressionDict(
        known, dict_type=zstandard.DICT_TYPE_RAWCONTENT))
    return (len(primed.compress(candidate.encode())) - len(primed.compress(known[:len(candidate)]))) / len(candidate)


def _base(text: str, lower: str) -> Iterator[tuple[int, int, int]]:
    if (":" in text or "=" in text) and any(word in lower for word in ASSIGNED):
        yield from ((m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8)
    if "AKIA" in text:
        yield from ((m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16)
    yield from ((m.start(), 2, m.end()) for m in _HEX.finditer(text))


def _merged(spans: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Start and end of the stretches that the spans cover, in order."""
    out: list[tuple[int, int]] = []
    for start, _, end in sorted(spans):
        if out and start < out[-1][1]:
            start, end = out[-1][0], max(out.pop()[1], end)
        out.append((start, end))
    return out


def find_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind (an index into ``KINDS``) and end of each secret, in order."""
    lower = text.lower()
    spans = list(_base(text, lower))
    if any(word in lower for word in SENSITIVE):
        words, near = [m.span() for m in _SENSITIVE.finditer(text)], 0
        known, passed = _merged(spans), 0
        for m in _CANDIDATE.finditer(text):
            while near < len(words) and words[near][1] + REACH < m.start():
                near += 1
            if near == len(words):
                break
            while passed < len(known) and known[passed][1] <= m.start():
                passed += 1
            if words[near][0] - REACH > m.end() or passed < len(known) and known[passed][0] < m.end():
                continue
            before, after = text[max(0, m.start() - SURROUNDINGS):m.start()], text[m.end():m.end() + SURROUNDINGS]
            if novelty(m[0], before, after) >= BYTES_PER_CHARACTER:
                spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``spans``: kind, start and end (exclusive, in characters) of each secret,
    by start and then in the order of ``KINDS``.

    Spans of different kinds may overlap. Null and empty texts have none. A
    column already named ``spans`` is replaced.
    """
    def work(texts: pa.Array) -> dict[str, object]:
        return {"spans": [[{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in find_spans(t or "")]
                          for t in texts.to_pylist()]}

    return derive(docs, text, "spans array<struct<kind:string,start:int,end:int>>", work)


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with ``mask`` in place of each secret; a text without one is unchanged."""
    def work(texts: pa.Array) -> dict[str, object]:
        return {text: [t and hide(t, mask) for t in texts.to_pylist()]}

    return derive(docs, text, f"`{text}` string", work).select(*docs.columns)


def hide(text: str, mask: str) -> str:
    parts, done = [], 0
    for start, _, end in find_spans(text):
        if start >= done:
            parts += [text[done:start], mask]
        done = max(done, end)
    return "".join([*parts, text[done:]])
