"""Encoding and decoding with reuse of content-defined chunks.

A rolling hash over the last characters decides where a text is cut, so a
passage that several documents share is cut alike in all of them and encoded
once per worker. A cut may fall inside a word. Each chunk therefore keeps the
text before its first and after its last space apart, and joining two chunks
encodes the text around the cut again, as far as the next space on either side:
beyond it the ids agree with those of the whole text.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 16  # characters under the rolling hash; a power of two
CHUNK_BITS = 8  # a cut every 2**CHUNK_BITS characters on average
CACHE_WORDS, CACHE_CHUNKS = 500_000, 20_000  # bound the memory of one worker

_BASE = 0x01000193


def chunk_ends(text: str) -> list[int]:
    """Where the chunks of ``text`` end, in code points; a cut depends on the ``WINDOW`` characters before it."""
    h = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    width, factor = 1, _BASE
    while width < WINDOW and len(h) > width:
        h = h[:-width] * np.uint32(factor) + h[width:]
        width, factor = 2 * width, factor * factor % (1 << 32)
    if width < WINDOW:
        return [len(text)]
    ends = (np.flatnonzero((h * np.uint32(0x9E3779B1)) >> np.uint32(32 - CHUNK_BITS) == 0) + WINDOW).tolist()
    return ends if ends and ends[-1] == len(text) else [*ends, len(text)]


class _Words(dict):
    """Packed ids of each run of text without spaces."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def _all_letters(self, word: str) -> bool:
        """Whether the vocabulary sees letters alone: its normal form may turn one into a letter and a mark."""
        normal = self.tokenizer.normalizer
        return word.isalpha() and (normal.normalize_str(word) if normal else word).isalpha()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHE_WORDS:
            self.clear()
        if "\n" in word:  # dropped and split at, like a space
            ids = b"".join([self[part] for part in word.split("\n")])
        elif word[-1:] in (".", ",") and self._all_letters(word[:-1]):  # letters and stops are never one token
            ids = self[word[:-1]] + self[word[-1]]
        else:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        self[word] = ids
        return ids


class ChunkedCodec:
    """Ids and texts as a vocabulary file's own library gives them.

    The vocabulary must drop white space and split at it, as vocabularies with
    word ends do; no added token may hold a space. The constructor checks it.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        probe = "ab. 's  a,\n'll b"
        parts = [i for p in ["ab", ".", "'s", "a", ",", "'ll", "b"] for i in self.tokenizer.encode(p, add_special_tokens=False).ids]
        added = self.tokenizer.get_added_tokens_decoder().values()
        if parts != self.tokenizer.encode(probe, add_special_tokens=False).ids or any(
            " " in t.content or t.lstrip or t.rstrip or t.single_word for t in added
        ):
            raise ValueError(f"{path} does not split texts at spaces")
        self._words = _Words(self.tokenizer)
        self._chunks: dict[str, tuple[str, bytes, str] | None] = {}

    def _chunk(self, chunk: str) -> tuple[str, bytes, str] | None:
        """Text before the first space, ids up to the last one, text after it; None without spaces."""
        if chunk in self._chunks:
            return self._chunks[chunk]
        if len(self._chunks) >= CACHE_CHUNKS:
            self._chunks.clear()
        head, *words = chunk.split(" ")
        parts = (head, b"".join(map(self._words.__getitem__, words[:-1])), words[-1]) if words else None
        self._chunks[chunk] = parts
        return parts

    def encode(self, text: str | None) -> bytes:
        """The ids as packed unsigned 32-bit integers; none for a null or empty text."""
        if not text:
            return b""
        out, start, open_word = [], 0, []
        for end in chunk_ends(text):
            chunk = text[start:end]
            start = end
            if parts := self._chunk(chunk):
                head, ids, tail = parts
                # the word around the cut is encoded again as a whole
                out += [self._words["".join([*open_word, head])], ids]
                open_word = [tail]
            else:
                open_word.append(chunk)
        return b"".join([*out, self._words["".join(open_word)]])

    def decode(self, ids: bytes) -> str:
        return self.tokenizer.decode(array("I", ids).tolist(), skip_special_tokens=False)


@lru_cache(maxsize=2)
def chunked_codec(path: str) -> ChunkedCodec:
    """One codec, with its caches, per worker process and vocabulary."""
    return ChunkedCodec(path)


CODED = "doc_id long, n_tokens long, ids binary, decoded string"


def _code(batches: Iterator[pa.RecordBatch], path: str, digests: bool) -> Iterator[pa.RecordBatch]:
    codec = chunked_codec(path)
    for batch in batches:
        ids = [codec.encode(text.as_py()) for text in batch.column(1)]
        texts = [codec.decode(i) for i in ids]
        counts = pa.array([len(i) // 4 for i in ids], pa.int64())
        if digests:
            columns = [
                pa.array([hashlib.sha256(i).hexdigest() for i in ids], pa.string()),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in texts], pa.string()),
            ]
            names = ["ids_sha256", "decoded_sha256"]
        else:
            columns, names = [pa.array(ids, pa.binary()), pa.array(texts, pa.string())], ["ids", "decoded"]
        yield pa.RecordBatch.from_arrays([batch.column(0), counts, *columns], ["doc_id", "n_tokens", *names])


def encode_and_decode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, n_tokens, ids, decoded`` of every document (``doc_id``, ``text``).

    ``ids`` are packed little-endian unsigned 32-bit integers and ``decoded`` is
    the text they stand for. A null or empty text has no ids and decodes to an
    empty text.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(partial(_code, path=vocabulary, digests=False), CODED)


def encoding_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Like :func:`encode_and_decode`, with SHA-256 digests in place of ids and texts."""
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return rows.mapInArrow(partial(_code, path=vocabulary, digests=True), schema)
