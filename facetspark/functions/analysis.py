"""Text analysis as Spark column expressions.

One analysis chain serves documents and queries alike:

1. tokenize: a token is a maximal run of characters whose Unicode general
   category is a letter (L*) or a number (N*). Everything else, combining
   marks included, separates tokens. No Unicode normalisation happens first,
   so ``e`` followed by U+0301 inside a word splits that word.
2. fold: lower-case per Unicode, then replace every precomposed Latin letter
   carrying a diacritic or a stroke by its base letter, then write out ß, æ
   and œ.

Everything here is a built-in JVM expression (``regexp_extract_all``,
``lower``, ``translate``, ``replace``), so analysis stays inside whole-stage
code generation and never calls Python per row.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token: a run of Unicode letters and numbers (Java regex syntax).
TOKEN_PATTERN = r"[\p{L}\p{N}]+"

# Gap between the positions of two consecutive values of one field, so that
# phrases and proximity never match across values.
POSITION_GAP = 100

# The one capital whose lower case is two characters.
DOTTED_I = "İ"

# Letters written out as two: sharp s to ss, ash to ae, ethel to oe.
EXTRA_FOLDS_MANY = {"ß": "ss", "æ": "ae", "œ": "oe"}

# Latin blocks that hold precomposed letters with diacritics:
# Latin-1 Supplement, Latin Extended-A and -B, Latin Extended Additional.
_LATIN_RANGES = ((0x00C0, 0x0250), (0x1E00, 0x1F00))


def _build_fold_table() -> tuple[str, str]:
    """Derive the one-to-one folding table from Unicode letter names.

    A small letter "X with ..." folds to the small letter X. Names cover the
    letters with a stroke too, which have no decomposition.
    """
    src, dst = [], []
    for lo, hi in _LATIN_RANGES:
        for cp in range(lo, hi):
            ch = chr(cp)
            base, mark, _ = unicodedata.name(ch, "").partition(" WITH ")
            if not mark or not base.startswith("LATIN SMALL LETTER "):
                continue
            try:
                dst.append(unicodedata.lookup(base))
            except KeyError:  # the letter exists with a mark only
                continue
            src.append(ch)
    return "".join(src), "".join(dst)


FOLD_FROM, FOLD_TO = _build_fold_table()


def fold_python(token: str) -> str:
    """Pure-Python twin of :func:`fold`, for tests and small helpers."""
    t = token.replace(DOTTED_I, "i").lower().translate(str.maketrans(FOLD_FROM, FOLD_TO))
    for k, v in EXTRA_FOLDS_MANY.items():
        t = t.replace(k, v)
    return t


def tokenize_python(text: str) -> list[str]:
    """Pure-Python twin of :func:`tokenize`, for tests and small helpers."""
    out, cur = [], []
    for ch in text:
        if unicodedata.category(ch)[0] in ("L", "N"):
            cur.append(ch)
        elif cur:
            out.append("".join(cur))
            cur = []
    if cur:
        out.append("".join(cur))
    return out


def analyze_python(text: str) -> list[str]:
    return [fold_python(t) for t in tokenize_python(text or "")]


def tokenize(value: Column) -> Column:
    """Tokens of one string value, in order (original case and accents)."""
    return F.regexp_extract_all(value, F.lit(TOKEN_PATTERN), F.lit(0))


def fold(token: Column) -> Column:
    """Fold one token: lower-case, then strip diacritics of Latin letters (ASCII has none)."""
    out = F.translate(F.lower(F.translate(token, DOTTED_I, "i")), FOLD_FROM, FOLD_TO)
    for k, v in EXTRA_FOLDS_MANY.items():
        out = F.replace(out, F.lit(k), F.lit(v))
    return F.when(F.octet_length(token) == F.length(token), F.lower(token)).otherwise(out)


def analyze(value: Column) -> Column:
    """Folded terms of one string value: ``array<string>``."""
    return F.transform(tokenize(value), fold)


def analyze_values(values: Column) -> Column:
    """Folded terms per value of a multi-valued field: ``array<array<string>>``."""
    return F.transform(values, analyze)


def place_tokens(token_lists: Column) -> Column:
    """``array<struct<pos:int, token:string>>`` from per-value token arrays, in one pass.

    The k-th token of value i gets position ``tokens in values 0..i-1 +
    POSITION_GAP * i + k``. The token lists are a lambda variable here, so
    each value's tokens are computed once, whatever the number of values.
    """
    elem = "array<struct<pos:int,token:string>>"
    init = F.struct(F.array().cast(elem).alias("out"), F.lit(0).alias("n"), F.lit(0).alias("i"))

    def step(acc: Column, toks: Column) -> Column:
        start = acc["n"] + F.lit(POSITION_GAP) * acc["i"]
        placed = F.transform(toks, lambda t, k: F.struct((start + k).cast("int").alias("pos"), t.alias("token")))
        return F.struct(
            F.concat(acc["out"], placed).alias("out"),
            (acc["n"] + F.size(toks)).alias("n"),
            (acc["i"] + 1).alias("i"),
        )

    return F.aggregate(token_lists, init, step, lambda acc: acc["out"])


def with_positions(df, values: str, analyse_value, out: str = "toks"):
    """Add ``out`` = positioned tokens of the ``values`` array column (see :func:`place_tokens`)."""
    d = df.withColumn("_tl", F.transform(F.col(values), analyse_value))
    return d.withColumn(out, place_tokens(F.col("_tl"))).drop("_tl")


def explode_tokens(toks: str = "toks") -> Column:
    """Generator of ``pos, token`` rows. The outer form keeps Spark from re-deriving the token
    array in an inferred pre-filter; callers drop the null row of an empty array."""
    return F.inline_outer(F.col(toks))


def fold_sql(expr: str) -> str:
    """The fold chain as SQL text over ``expr`` (used by DuckDB checks)."""
    src = FOLD_FROM.replace("'", "''")
    dst = FOLD_TO.replace("'", "''")
    out = f"translate(lower(replace({expr}, '{DOTTED_I}', 'i')), '{src}', '{dst}')"
    for k, v in EXTRA_FOLDS_MANY.items():
        out = f"replace({out}, '{k}', '{v}')"
    return out


# DuckDB twin of :func:`analyze` for one string expression: list of folded terms.
def analyze_sql(expr: str) -> str:
    tokens = f"regexp_extract_all({expr}, '[\\p{{L}}\\p{{N}}]+')"
    return f"list_transform({tokens}, lambda t: {fold_sql('t')})"
