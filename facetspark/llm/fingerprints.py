"""Winnowed fingerprints of texts, in DataFrame functions alone.

The characters of a text are hashed in runs of ``GRAM``, so that scripts without
spaces are treated like any other. Of every ``WINDOW`` neighbouring hashes the
smallest is kept, the rightmost of equal ones, together with its position. Any
passage of ``GRAM + WINDOW - 1`` characters that two texts share therefore leaves
a common hash in both fingerprints. Windows also reach past both ends of a text,
where they hold fewer hashes. So texts of any length have a fingerprint, and two
texts that begin or end with the same ``GRAM`` characters have a common hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAM = 10
WINDOW = 32  # a power of two

_LOW = (1 << 32) - 1  # positions count down from here, so that the smallest value is the rightmost
_NOTHING = (1 << 63) - 1  # above every hash with its position


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), 0)


def fingerprint(text: Column) -> Column:
    """The kept hashes with their positions, each pair in one integer: hash above, position below.

    A text with fewer characters than a run has one hash of all of them; null is
    taken as empty. Equal texts have equal fingerprints.
    """

    def grams(chars: Column) -> Column:  # four bytes each, so that a run is found without reading what precedes it
        last = F.greatest((F.length(chars) / 4).cast("int") - GRAM + 1, F.lit(1))

        def hashed(i: Column) -> Column:
            h = F.xxhash64(F.substring(chars, i * 4 - 3, F.lit(4 * GRAM))).bitwiseAND(F.lit((1 << 31) - 1))
            return F.shiftleft(h, 32).bitwiseOR(F.lit(_LOW) - i)

        return F.transform(F.sequence(F.lit(1), last), hashed)

    def smallest(values: Column, width: int = 1) -> Column:
        """The smallest of each window, from those of windows half as wide."""
        if width == WINDOW:
            return F.array_distinct(values)
        n = F.greatest(F.size(values) - width, F.lit(0))
        pairs = F.zip_with(F.slice(values, 1, n), F.slice(values, 1 + width, n), lambda a, b: F.least(a, b))
        return _let(pairs, lambda v: smallest(v, 2 * width))

    def winnow(values: Column) -> Column:
        beyond = F.array_repeat(F.lit(_NOTHING), WINDOW - 1)
        return _let(F.concat(beyond, values, beyond), lambda v: smallest(v))

    return _let(_let(F.encode(F.coalesce(text, F.lit("")), "UTF-32"), grams), winnow)


def hashes(prints: Column) -> Column:
    """The distinct hashes of a fingerprint."""
    return F.array_distinct(F.transform(prints, lambda p: F.shiftright(p, 32)))


def positions(prints: Column) -> Column:
    """``hash`` and 0-based character ``position`` of each part of a fingerprint, to locate a match."""
    return F.transform(
        prints,
        lambda p: F.struct(
            F.shiftright(p, 32).alias("hash"), (F.lit(_LOW - 1) - p.bitwiseAND(F.lit(_LOW))).alias("position")
        ),
    )


def likeness(a: Column, b: Column) -> Column:
    """Share of common hashes in all hashes of two fingerprints, given as :func:`hashes`."""
    common = F.size(F.array_intersect(a, b))
    return common / (F.size(a) + F.size(b) - common)


def written(distinct: Column) -> Column:
    """A fingerprint's hashes as text."""
    return F.array_join(F.transform(distinct, lambda h: F.lower(F.hex(h))), ",")


def in_order(docs: DataFrame) -> DataFrame:
    """``doc_id, text, prints`` of documents beside ``next_text`` and ``next_prints`` of the next one by id.

    After the last document comes the first. A null text is taken as empty, a
    null id comes first, and rows that repeat an id follow each other in order of
    their text. Rows are dealt out in ranges of the id. Each range also gets a
    copy of the first row of the range after it, so no range has to know another.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    rows = docs.select("doc_id", key.alias("key"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    rows = rows.withColumn("prints", hashes(fingerprint(F.col("text"))))
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = rows.select("key")
    cuts = keys.agg(F.percentile_approx("key", [i / ranges for i in range(1, ranges)] or [0.5], 10 * ranges)).first()[0]
    cuts = sorted(set(cuts or []))
    bounds = F.array(*[F.lit(c) for c in cuts]) if cuts else F.array().cast("array<bigint>")
    number = F.size(F.filter(bounds, lambda c: c <= F.col("key")))
    firsts = sorted(keys.withColumn("range", number).groupBy("range").agg(F.min("key")).collect())
    before = {key: firsts[i - 1][0] for i, (_, key) in enumerate(firsts)}
    dealt = rows.withColumn("range", number).withColumn("guest", F.lit(False))
    if before:
        # one row per range, of which there are as many as partitions
        places = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])
        guests = rows.filter(F.col("key").isin(list(before)))
        guests = guests.withColumn("range", F.element_at(places, F.col("key"))).withColumn("guest", F.lit(True))
        dealt = dealt.unionByName(guests)
    order = Window.partitionBy("range").orderBy("guest", "key", "text")
    return (
        dealt.withColumn("next_text", F.lead("text").over(order))
        .withColumn("next_prints", F.lead("prints").over(order))
        .filter("not guest")
        .drop("range", "guest", "key")
    )


def compare_versions(rows: DataFrame) -> DataFrame:
    """Fingerprints of documents beside those of an edited copy and of the next document.

    Takes rows of :func:`in_order` with the text of the copy as ``edited``. Returns ``doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``.
    """
    n_chars = F.char_length("text").cast("long").alias("n_chars")
    both = rows.select("doc_id", n_chars, "prints", "next_prints", "edited")
    both = both.withColumn("edited_prints", hashes(fingerprint(F.col("edited"))))
    return both.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        written(F.col("prints")).alias("fingerprint"),
        written(F.col("edited_prints")).alias("edited_fingerprint"),
        likeness(F.col("prints"), F.col("edited_prints")).alias("near_edited"),
        likeness(F.col("prints"), F.col("next_prints")).alias("near_next"),
    )
