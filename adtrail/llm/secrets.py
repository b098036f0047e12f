"""Secret scans: keywords first, exact patterns only where one stands, then checksums.

An Aho-Corasick automaton finds every keyword of every kind in one pass over the
text. A kind's regular expression is anchored at its keyword's place and never
searches. Hexadecimal digests have no keyword; their own length gives them away.
Tokens that carry a checksum are reported only if it is right, which removes
look-alikes.

Kinds, in the order in which they are listed where spans begin together:
assign (a value of 8 or more characters assigned to a password, secret, token or
API key), access (cloud access key ids), hex (32 or more lower-case hexadecimal
digits), github and npm (access tokens whose last six characters are the CRC-32
of the rest in base 62), pem (private key blocks, also PGP's, those with header lines
and those whose line ends are escaped, as in JSON).

Defined cases: a null text is an empty one; spans of one kind don't overlap, those
of different kinds may; positions count code points, ends are exclusive. Other
columns are kept where a table is returned, whatever their names.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.llm.words import give_back

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "github", "npm", "pem")

#: Keywords (in lower case) that begin a match of each kind.
KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "github": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
    "npm": ("npm_",),
    "pem": ("-----begin",),
}
PATTERNS = {
    "assign": re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "github": re.compile(r"gh[pousr]_([A-Za-z0-9]{36})(?![A-Za-z0-9])"),
    "npm": re.compile(r"npm_([A-Za-z0-9]{36})(?![A-Za-z0-9])"),
    "pem": re.compile(r"""-----BEGIN\x20([A-Z0-9\x20]*PRIVATE\x20KEY(?:\x20BLOCK)?)-----(?:\s|\\+[nr])*+
                          (?:[A-Za-z][A-Za-z0-9-]*+:(?:[^\r\n\\]|\\(?![\\nr]))*+(?:\s|\\+[nr])++)*+  # header lines
                          [A-Za-z0-9+/=\s\\]*+-----END\x20\1-----""", re.VERBOSE),
}
HEX = re.compile(r"[0-9a-f]{32,}")
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
SPANS = "array<struct<kind: string, start: int, end: int>>"


def checksum(body: str) -> str:
    """The CRC-32 of a token's body as six digits of base 62."""
    n, out = zlib.crc32(body.encode()), ""
    for _ in range(6):
        n, digit = divmod(n, 62)
        out = BASE62[digit] + out
    return out


VALID = {
    "assign": lambda m: len(m[1]) >= 8,
    "access": lambda m: len(m[0]) >= 16,
    "github": lambda m: checksum(m[1][:30]) == m[1][30:],
    "npm": lambda m: checksum(m[1][:30]) == m[1][30:],
    "pem": lambda m: True,
}


def automaton() -> ahocorasick.Automaton:
    words = ahocorasick.Automaton()
    for kind, keys in KEYWORDS.items():
        for key in keys:
            words.add_word(key, (kind, len(key)))
    words.make_automaton()
    return words


def find(text: str, words: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start and then kind."""
    low = text.lower()
    if len(low) != len(text):  # a letter whose lower case is longer would shift what follows
        low = "".join(c.lower() if c.isascii() else c for c in text)
    found, over = [("hex", *m.span()) for m in HEX.finditer(text)], dict.fromkeys(KEYWORDS, 0)
    for last, (kind, length) in words.iter(low):
        start = last - length + 1
        if start >= over[kind] and (m := PATTERNS[kind].match(text, start)):
            over[kind] = m.end()
            if VALID[kind](m):
                found.append((kind, *m.span()))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def secret_spans(text: str | F.Column) -> F.Column:
    """The spans of secrets in a text column, as an array of (kind, start, end)."""

    @F.pandas_udf(SPANS)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = automaton()
        for texts in batches:
            yield pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in find(t or "", words)] for t in texts], dtype=object)

    return scan(text)


def redacted(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """The documents with every secret replaced by a mark, and n_chars brought up to date."""

    @F.pandas_udf("string")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = automaton()
        for texts in batches:
            out = []
            for text in texts:
                at, parts = 0, []
                for _, start, end in find(text or "", words):
                    if start >= at:
                        parts += [text[at:start], mark]
                    at = max(at, end)
                out.append("".join([*parts, text[at:]]) if parts else text)
            yield pd.Series(out, dtype=object)
        give_back()

    cleaned = docs.withColumn("text", clean("text"))
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cleaned
