"""Exact token ids for whole texts, reusing the encoding of text pieces seen before.

A piece ends before every single space that stands between two other
characters. The split patterns of the supported vocabularies never match
across such a place, so the ids of a text are those of its pieces in a row,
and a piece needs encoding only once per worker.
"""

from __future__ import annotations

import json
import os
from array import array
from functools import lru_cache

import regex

CACHE_BYTES = 32 << 20  # bounds the memory of one worker; past it the cache starts anew
ENTRY_BYTES = 160  # of a piece beside its characters and ids, about

# A space between two other characters.
_CUT = regex.compile(r"(?<=\S) (?=\S)")

# The split pattern of byte-level vocabularies that keep a leading space with its word.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def default_folder() -> str:
    return os.environ["TOKENIZER_DIR"]


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(rest)}


class _Unsafe(Exception):
    """A piece has white space at an edge, so the spaces beside it are no cuts."""


class _Pieces(dict):
    """Packed ids of each piece with the space before it; a missing piece is encoded on first use."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode
        self.held = 0

    def __missing__(self, piece: str) -> bytes:
        if not piece or piece[0].isspace() or piece[-1].isspace():
            raise _Unsafe
        ids = array("I", self.encode(" " + piece)).tobytes()
        self.held += ENTRY_BYTES + len(piece) + len(ids)
        if self.held > CACHE_BYTES:
            self.clear()
            self.held = 0
        self[piece] = ids
        return ids


class ByteLevelEncoder:
    """Ids of a byte-level BPE vocabulary file (``.json``) as packed unsigned 32-bit integers.

    The merges run in a compiled byte-pair encoder built from the same file;
    added tokens inside a text get their own id, as the file's library does.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        alphabet = _byte_alphabet()
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {
            bytes(alphabet[c] for c in token): i
            for token, i in spec["model"]["vocab"].items()
            if token not in added
        }
        core = tiktoken.Encoding(
            os.path.basename(path),
            pat_str=BYTE_LEVEL_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=added,
        )
        self._core = core
        self._mark = os.path.commonprefix(list(added))  # in every text that holds an added token
        self._after_space = _Pieces(self._encode)

    def _encode(self, text: str) -> list[int]:
        if self._mark in text:
            return self._core.encode(text, allowed_special="all")
        return self._core.encode_ordinary(text)

    def _pack(self, text: str) -> bytes:
        return array("I", self._encode(text)).tobytes()

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        first, *rest = text.split(" ")
        if rest and (not first or first[-1].isspace()):
            return self._in_runs(text)
        try:
            return self._pack(first) + b"".join(map(self._after_space.__getitem__, rest))
        except _Unsafe:
            return self._in_runs(text)

    def _in_runs(self, text: str) -> bytes:
        """For texts with runs of white space: those stay whole, inside a longer part."""
        first, *rest = _CUT.split(text)
        return self._pack(first) + b"".join(self._pack(" " + part) for part in rest)


@lru_cache(maxsize=4)
def byte_level_encoder(path: str) -> ByteLevelEncoder:
    """One encoder, with its cache, per worker process and vocabulary."""
    return ByteLevelEncoder(path)
