"""Secrets in texts: known formats, and strings that are new to a compressor in a sensitive context.

Three formats are always reported: assignments to names such as ``password``, access key ids, and long
hexadecimal strings. Beyond them, strings that follow a sensitive word are measured by how many bytes they add
to a zstandard stream already primed with the text around them and a dictionary of common identifiers. Names,
words and repeated values are known to it and cost little; a random key has to be stored almost in full.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "novel")
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
#: Words that make the strings after them sensitive.
SENSITIVE = ("password", "passwd", "passphrase", "secret", "token", "api_key", "apikey", "api key", "access key",
             "private key", "credential", "bearer", "authorization")
CUE = re.compile("|".join(SENSITIVE), re.I)
SHORTEST = 12
STRING = re.compile(rf"[A-Za-z0-9+/_=.~$!%*#@-]{{{SHORTEST},}}")
#: What stands between the words "private key" and the key itself, and one more line of a string that is broken into lines.
HEAD = re.compile(r"(?:\x20BLOCK)?-----(?:(?:\s|\\[rn])*[A-Za-z-]+:\x20[^\n\\]*(?:\n|(?:\\r)?\\n))*(?:\s|\\[rn])*", re.I)
LINE = re.compile(r"(?:\r?\n|(?:\\r)?\\n)[\x20\t]*([A-Za-z0-9+/=]+)(?=[\x20\t]*(?:[\r\n\\]|\Z))")
CLOSING = re.compile(r"[\x20\t\r\n]*(?:\\[rn])*[\x20\t]*(?:=[A-Za-z0-9+/]{4}\s*)?-----END")
#: Identifiers and formats that are common in code and configuration, for priming the compressor.
IDENTIFIERS = b"""abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 00000000 xxxxxxxx 12345678 changeme example
example.com localhost 127.0.0.1 http:// https:// www. .json .yaml .html config default settings environment variable
access_token refresh_token client_secret client_id api_key private_key public_key authorization bearer password username
your_password your_token_here placeholder undefined null true false function return import string integer version release
user_id session_id request response timestamp 2020-01-01T00:00:00Z 00000000-0000-0000-0000-000000000000"""
HEX_DIGITS = bytes.maketrans(b"abcdef123456789", b"0" * 15)


def novelty(candidate: str, around: str) -> float:
    """Bytes that ``candidate`` adds to a stream primed with ``around`` and the identifiers, per character."""
    known = zstandard.ZstdCompressionDict(IDENTIFIERS + b"\n" + around.encode("utf-8", "replace"),
                                          dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    pack = zstandard.ZstdCompressor(level=9, dict_data=known, write_checksum=False, write_content_size=False)
    data = candidate.encode("utf-8", "replace")
    return (len(pack.compress(data)) - len(pack.compress(b""))) / max(len(data), 1)


def block_end(text: str, start: int, end: int) -> int:
    """Where a string ends that goes on over directly following lines, of equal length but for the last."""
    width = end - start
    while (line := LINE.match(text, end)) and len(line[1]) <= width:
        if len(line[1]) < width - 1 and not CLOSING.match(text, line.end()) and not line[1].endswith("="):
            break
        end = line.end()
    return end


def find_secrets(text: str, reach: int = 48, context: int = 512, least: float = 0.7) -> list[tuple[int, int, str]]:
    """Spans ``(start, end, kind)`` in code points, by start and then kind.

    ``novel`` spans follow a sensitive word within ``reach`` characters, mix letters and digits, overlap no other
    span and have a novelty of ``least`` or more against ``context`` characters on either side, in which other copies of
    the string itself don't count. A string that is broken
    into lines, such as a private key, is one span.
    """
    spans: list[tuple[int, int, str]] = []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        spans += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    if b"0" * 24 in text.encode("utf-8", "replace").translate(HEX_DIGITS):
        spans += [(*m.span(), "hex") for m in HEX.finditer(text)]
    if any(word in lower for word in SENSITIVE):
        starts, ends = zip(*sorted(s[:2] for s in spans)) if spans else ((), ())
        ends = list(accumulate(ends, max))
        done = 0
        for cue in CUE.finditer(text):
            head = HEAD.match(text, cue.end())
            first = head.end() if head else cue.end()
            for m in STRING.finditer(text, max(first, done), first + reach + SHORTEST - 1):
                if m.start() < done:
                    continue
                end = block_end(text, m.start(), STRING.match(text, m.start()).end())
                value, done = text[m.start():end], end
                before = bisect_left(starts, end)
                around = text[max(0, m.start() - context):m.start()] + text[end:end + context]
                if (any(c.isdigit() for c in value) and any(c.isalpha() for c in value)
                        and not (before and ends[before - 1] > m.start())
                        and novelty(value, around.replace(value, "")) >= least):
                    spans.append((m.start(), end, "novel"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def joined(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


FOUND = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"


def secrets_in(text: Column | str) -> Column:
    """Counts per format, a checksum of the formats' spans, and all spans, for each text of a column."""

    @F.pandas_udf(FOUND)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                spans = find_secrets(text)
                base = [s for s in spans if s[2] != "novel"]
                counts = [sum(s[2] == kind for s in base) for kind in KINDS[:3]]
                rows.append((*counts, hashlib.sha256(joined(base).encode()).hexdigest(), joined(spans)))
            yield pd.DataFrame(rows, columns=[x.split()[0] for x in FOUND.split(", ")])

    return scan(text)


def scan_documents(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id`` and what ``secrets_in`` finds in its whole text; a missing text counts as empty."""
    return docs.select("doc_id", secrets_in(F.coalesce("text", F.lit(""))).alias("_found")).select("doc_id", "_found.*")
