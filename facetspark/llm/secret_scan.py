"""Finding credentials in texts: keywords first, patterns only where a keyword stands.

One pass of a keyword automaton over the text gives the places where a secret
could begin; the anchored patterns run there and nowhere else. Long lower-case
hexadecimal runs have no keyword, so a plain class scan finds them. Tokens that
carry their own checksum are reported only when it holds.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: In the order in which kinds that start at one place are listed.
KINDS = ("assign", "access", "hex", "checked")

# Names of settings that hold secrets, and the fixed starts of access keys and checksummed tokens.
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
CHECKED_STARTS = ("ghp_", "gho_", "ghu_", "ghs_", "ghr_")

_ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_CHECKED = re.compile(r"gh[pousr]_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
_HEX = re.compile(r"[0-9a-f]{24,}")

_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

Span = tuple[int, int, str]


@lru_cache(maxsize=1)
def _keywords():
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for word in NAMES:
        automaton.add_word(word, (len(word), "assign"))
    automaton.add_word("akia", (4, "access"))
    for word in CHECKED_STARTS:
        automaton.add_word(word, (4, "checked"))
    automaton.make_automaton()
    return automaton


def base62_crc32(text: str) -> str:
    """The six-digit checksum that ends a checksummed token."""
    n, out = zlib.crc32(text.encode()), ""
    for _ in range(6):
        n, digit = divmod(n, 62)
        out = _DIGITS[digit] + out
    return out


def _accept(kind: str, match: re.Match) -> bool:
    if kind == "assign":
        return len(match[1]) >= 6
    if kind == "access":
        return len(match[0]) >= 20
    return base62_crc32(match[1]) == match[2]


_PATTERNS = {"assign": _ASSIGN, "access": _ACCESS, "checked": _CHECKED}


def find_secrets(text: str | None) -> list[Span]:
    """``(start, end, kind)`` in code points, in order of start and then of kind.

    Matches of one kind never overlap: each search goes on where the last match
    of its kind ended, also when that match was too short to count.
    """
    if not text:
        return []
    # one character for each code point, so that places agree with the text
    plain = text.encode("ascii", "replace").lower().decode("ascii")
    found: list[Span] = []
    reached = dict.fromkeys(_PATTERNS, 0)
    hits = sorted((end - size + 1, kind) for end, (size, kind) in _keywords().iter(plain))
    for start, kind in hits:
        if start < reached[kind]:
            continue
        if match := _PATTERNS[kind].match(text, start):
            reached[kind] = match.end()
            if _accept(kind, match):
                found.append((start, match.end(), kind))
    found += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def write_spans(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


SCANNED = (
    "doc_id long, n_assign long, n_access long, n_hex long, n_checked long, base_sha256 string, spans string"
)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            spans = find_secrets(text.as_py())
            kinds = [s[2] for s in spans]
            base = write_spans([s for s in spans if s[2] != "checked"])
            counts = {f"n_{k}": kinds.count(k) for k in KINDS}
            digest = hashlib.sha256(base.encode()).hexdigest()
            rows.append({"doc_id": doc_id, **counts, "base_sha256": digest, "spans": write_spans(spans)})
        yield pa.RecordBatch.from_pylist(
            rows,
            pa.schema(
                [("doc_id", pa.int64())]
                + [(f"n_{k}", pa.int64()) for k in KINDS]
                + [("base_sha256", pa.string()), ("spans", pa.string())]
            ),
        )


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Every secret of every document (``doc_id``, ``text``): counts by kind, a digest and the spans.

    ``base_sha256`` covers the kinds found by pattern alone. A text that is
    null, empty or without secrets has counts of 0 and no spans. One row comes
    back for each row, repeated ids included.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_scan, SCANNED)


def mask_text(text: str | None, mark: str = "[secret]") -> str | None:
    """The text with every secret, overlapping ones together, replaced by ``mark``."""
    out, at = [], 0
    for start, end, _ in find_secrets(text):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join(out) + text[at:] if out else text


def masked(text: Column) -> Column:
    """:func:`mask_text` for a column."""

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return texts.map(mask_text)

    return mask(text)
