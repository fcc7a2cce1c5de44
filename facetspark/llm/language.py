"""Language of a text by error-correcting output codes.

Every language has a codeword of bits. One binary classifier per bit, on
hashed letter trigrams of the whole text, votes with a margin; the language
whose codeword loses least against the margins wins. As codewords differ in
many bits, a few wrong classifiers do not change the answer. A second-best
codeword close behind marks the answer as ambiguous.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetspark.llm.sampling import sample_per_label

DIMS = 1 << 12
SAMPLE = 1_000  # labelled documents per language that the classifiers are fitted on, at most
BITS = 15
UNDETERMINED = "und"

_ONE_LETTER = re.compile(r"[^\W\d_]")


def has_letter(text: str | None) -> bool:
    """Whether any character is a letter; number signs such as a half are none."""
    if not text:
        return False
    return any(m[0].isalpha() for m in _ONE_LETTER.finditer(text))


def trigrams(text: str | None) -> np.ndarray:
    """Root shares of the hashed byte trigrams, as a vector of length 1; digits and marks count as spaces."""
    lower = (text or "").lower().encode("utf-8", "replace")
    raw = np.frombuffer(b" " + lower + b" ", np.uint8)
    letters = np.where((raw >= 97) & (raw <= 122) | (raw >= 128), raw, 32).astype(np.uint32)
    h = (letters[:-2] * np.uint32(40503) + letters[1:-1]) * np.uint32(40503) + letters[2:]
    h = h[(letters[:-2] != 32) | (letters[1:-1] != 32)]
    counts = np.bincount((h * np.uint32(0x9E3779B1)) >> np.uint32(20), minlength=DIMS)
    return np.sqrt(counts / max(len(h), 1)).astype(np.float32)


def codewords(n: int, bits: int = BITS) -> np.ndarray:
    """One row of +1 and -1 per language, chosen so that the closest two rows differ in many bits.

    Each bit tells some languages apart, so two languages have opposite rows.
    """
    rng = np.random.default_rng(17)
    width = max(bits, 2 * int(np.ceil(np.log2(max(n, 2)))) + 1)
    best, distance = np.ones((n, width)), -1
    for _ in range(200):
        code = rng.choice([-1.0, 1.0], (n, width))
        if n > 1:
            same = np.flatnonzero(np.abs(code.sum(0)) == n)
            code[same % n, same] *= -1
        apart = (width - code @ code.T) / 2 + np.eye(n) * width
        if apart.min(initial=width) > distance:
            best, distance = code, apart.min(initial=width)
    if distance <= 0:
        raise ValueError(f"no {width} bits found that tell {n} languages apart")
    return best


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray  # trigrams and a constant by bits

    def decode(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score from 0 to 1 and whether the second-best codeword is close behind."""
        if not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0, True
        margin = trigrams(text) @ self.weights[:-1] + self.weights[-1]
        # each bit counts by how sure its classifier is
        loss = np.logaddexp(0, -self.codes * margin).sum(1)
        likely = np.exp(loss.min() - loss)
        likely /= likely.sum()
        order = np.argsort(-likely, kind="stable")
        close = len(order) > 1 and likely[order[1]] > 0.5 * likely[order[0]]
        return self.languages[order[0]], float(likely[order[0]]), bool(close)


def fit_codes(x: np.ndarray, y: np.ndarray, languages: list[str], steps: int = 150) -> LanguageModel:
    """Logistic classifiers for all bits at once; ``y`` holds positions in ``languages``."""
    codes = codewords(len(languages))
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    target = codes[y].astype(np.float32)
    w = ahead = np.zeros((x.shape[1], codes.shape[1]), np.float32)
    momentum = 1.0
    # rows have length 1 besides the constant, so the curvature is at most a half
    for _ in range(steps if len(languages) > 1 else 0):
        slope = -target / (1 + np.exp(np.clip(target * (x @ ahead), -40, 40)))
        new = ahead - 2 * (x.T @ slope / len(x) + 1e-5 * ahead)
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead, w, momentum = new + np.float32((momentum - 1) / following) * (new - w), new, following
    return LanguageModel(languages, codes, w)


def fit_language(docs: DataFrame, per_language: int = SAMPLE) -> LanguageModel:
    """Learn from ``doc_id``, ``text`` and ``lang`` of labelled documents.

    At most ``per_language`` documents of each language take part, chosen by a
    hash of their id, so a rare language counts like a common one.
    """
    labelled = docs.select("doc_id", "lang").dropna()
    chosen = sample_per_label(labelled, "lang", per_language)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen.distinct()), "doc_id")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [trigrams(text.as_py()).astype(np.float16).tobytes() for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(found, pa.binary())], ["lang", "x"])

    rows = texts.filter(F.length("text") > 0).mapInArrow(extract, "lang string, x binary").toArrow()
    labels = rows["lang"].to_pylist()
    languages = sorted(set(labels))
    x = np.frombuffer(b"".join(v.as_py() for v in rows["x"]), np.float16).reshape(-1, DIMS).astype(np.float32)
    return fit_codes(x, np.array([languages.index(v) for v in labels], int), languages)


def language(text: Column, model: LanguageModel) -> Column:
    """A struct per text: ``lang``, ``score`` and ``ambiguous``."""

    @F.pandas_udf("lang string, score double, ambiguous boolean")
    def decode(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.decode(t) for t in texts], columns=["lang", "score", "ambiguous"])

    return decode(text)


def held_out(doc_id: Column) -> Column:
    """Every third document or so, by a checksum of its id: kept from learning, for measuring."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def identify_languages(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score, ambiguous`` of every document (``doc_id``, ``text``, ``lang``).

    The model learns from the documents that are not held out and name a
    language. A text that is null or has no letter is ``und`` with score 0, and so
    is every text when no document names a language. A null id counts as not
    held out.
    """
    out = F.coalesce(held_out(F.col("doc_id")), F.lit(False))
    model = fit_language(docs.filter(~out))
    rows = docs.select("doc_id", out.alias("held_out"), language(F.col("text"), model).alias("l"))
    return rows.select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score", "l.ambiguous")
