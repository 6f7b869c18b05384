"""Secret scans: fixed patterns, and strings that do not compress where secrets are written.

Three patterns report assignments to names like ``password``, access key ids
and long hexadecimal strings.  Beyond them, a long string that follows a word
like ``credential`` or ``bearer`` is a candidate.  A zstandard compressor that
is primed with a dictionary of common identifiers compresses the text around
the candidate with and without it; the difference is what the candidate adds.
Words, paths and identifiers that code repeats add little.  A candidate that
adds many bytes for its length is random, and is reported.  What follows a reported
string directly, after a line break or a dot, is measured too, as keys and signed
tokens are written in several pieces.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
KINDS = ("assign", "access", "hex", "novel")

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]{0,40}[0-9])[A-Za-z0-9+/_=-]{20,}", re.A)
SENSITIVE = re.compile(r"password|passwd|passphrase|pwd|secret|token|api.?key|private|credential|bearer|authoriz|signature", re.I | re.A)
# The next piece of a secret; the last line of a key block may be short.
MORE = re.compile(r"(?:\.|\\r\\n|\\n|[ \t]*\r?\n[ \t]*)(?:([A-Za-z0-9+/_=-]{20,})|([A-Za-z0-9+/=]+)(?=(?:\\[rn]|\s)*-----END ))", re.A)
# Identifiers and values that configuration files and code share.
IDENTIFIERS = b"""
password passwd passphrase secret token apikey api_key access_key secret_key private_key public_key client_id
client_secret credential credentials authorization bearer basic signature session session_id user username account
host hostname port database connection string localhost example config settings environment default true false null
http:// https:// www. .com .org .net .html .json .yaml index value name type version release build test debug
0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 2020-01-01T00:00:00 00000000-0000-0000-0000-000000000000
"""


class Novelty:
    """Bytes that a string adds to its compressed surroundings, for each of its own bytes."""

    def __init__(self, identifiers: bytes = IDENTIFIERS):
        primed = zstandard.ZstdCompressionDict(identifiers, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.packer = zstandard.ZstdCompressor(level=9, dict_data=primed)

    def __call__(self, before: str, string: str, after: str) -> float:
        around = (before + after).encode()
        whole = (before + after + string).encode()
        return (len(self.packer.compress(whole)) - len(self.packer.compress(around))) / len(string.encode())


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of the pattern matches, in code points."""
    spans = []
    if any(name in (low := text.lower()) for name in NAMES) or not low.isascii():
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def novel_spans(
    text: str, known: list[tuple[int, int, int]], novelty: Novelty, least: float = 0.6, around: int = 200, near: int = 48
) -> Iterator[tuple[int, int, int]]:
    """Candidates outside ``known`` spans that add at least ``least`` compressed bytes for each of their bytes.

    A candidate needs a sensitive word within ``near`` characters before it, or a secret that it continues.
    """
    done = 0
    for m in CANDIDATE.finditer(text):
        a, b = m.span()
        if a < done or not SENSITIVE.search(text, max(0, a - near), a):
            continue
        closing = False
        while True:
            if not any(s < b and a < e for s, _, e in known):
                if not closing and novelty(text[max(0, a - around) : a], text[a:b], text[b : b + around]) < least:
                    break
                yield a, 3, b
            done = b
            more = MORE.match(text, b)
            if not more:
                break
            closing = more[1] is None
            a, b = more.span(2 if closing else 1)


def secret_spans(text: Column) -> Column:
    """array<struct<kind, start, end>>: all secrets of a text by start, then kind; code points, end exclusive.

    ``kind`` is ``assign``, ``access``, ``hex`` or ``novel``.  Matches of one kind
    never overlap; those of different kinds may.  Null and empty texts have none.
    """
    novelty = None

    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def scan(texts: pa.Array) -> pa.Array:
        nonlocal novelty
        novelty = novelty or Novelty()
        out = []
        for t in texts:
            t = t.as_py() or ""
            known = base_spans(t)
            spans = sorted([*known, *novel_spans(t, known, novelty)])
            out.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans])
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        return pa.array(out, pa.list_(kind))

    return scan(text)


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span replaced by ``mark``; overlapping spans become one. Texts without spans stay as they are."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for t, spans in zip(texts, found):
            t, done, parts = t.as_py(), 0, []
            for s in spans.as_py() or ():
                if s["start"] >= done:
                    parts += [t[done : s["start"]], mark]
                done = max(done, s["end"])
            out.append("".join([*parts, t[done:]]) if parts else t)
        return pa.array(out, pa.string())

    return F.when(F.size(spans) > 0, cut(text, spans)).otherwise(text)
