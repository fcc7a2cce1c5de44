"""The manifest against a tree built in plain Python, on rows made up for the test."""

import hashlib

from facetspark.llm import manifest
from facetspark.tables import new_output_dir

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, digest string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def expected(rows, now):
    """The manifest of ``rows`` and what the rows ``now`` (by id) fold to."""
    languages = {}
    for row in sorted(rows, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0])):
        languages.setdefault(row[2], []).append(row)
    trees = [tree([leaf(r) for r in own]) for own in languages.values()]
    top = tree([t[-1][0] for t in trees])
    out = []
    for j, (own, levels) in enumerate(zip(languages.values(), trees, strict=True)):
        for i, row in enumerate(own):
            at, beside = leaf(now[row[0]]) if row[0] in now else None, []
            for part, p in ((levels, i), (top, j)):
                for nodes in part[:-1]:
                    run, k = nodes[p // 8 * 8 : p // 8 * 8 + 8], p % 8
                    beside += run[:k] + run[k + 1 :]
                    at = at and digest(*run[:k], at, *run[k + 1 :])
                    p //= 8
            root = top[-1][0]
            out.append((row[0], levels[0][i], levels[-1][0], root, digest(*beside), at, at == root))
    return sorted(out)


def check(spark, rows, now):
    docs = spark.createDataFrame(rows, SCHEMA)
    written = manifest.write_manifest(docs, new_output_dir(spark, "manifest"))
    return sorted(map(tuple, manifest.verify(written, spark.createDataFrame(now, SCHEMA)).collect()))


def test_manifest_equals_plain_tree(spark):
    sizes = {None: 3, "": 1, "de": 9, "en": 600, "fr": 64, "é": 8, "z": 65} | {f"l{k}": 1 for k in range(5)}
    ids = iter(range(10_000, 0, -7))
    rows = [
        (next(ids), "s" * (i % 3) or None, lang, None if i % 5 == 0 else i, None if i % 11 == 0 else f"Text é {i % 40}", "x")
        for lang, n in sizes.items()
        for i in range(n)
    ]
    now = [(*r[:4], r[4] and r[4].replace("T", "t") if r[0] % 3 else r[4], "y") for r in rows if r[0] % 10]
    assert check(spark, rows, now) == expected(rows, {r[0]: r for r in now})


def test_single_documents_and_none(spark):
    row = (5, "a", "en", 1, "b", "x")
    assert check(spark, [row], [row]) == [(5, *[leaf(row)] * 3, digest(), leaf(row), True)]
    rows = [row, (6, "a", "de", 1, "b", "x")]
    assert check(spark, rows, rows) == expected(rows, {r[0]: r for r in rows})
    assert check(spark, [], [row]) == []


def test_rows_that_repeat_an_id_are_leaves_of_their_own(spark):
    rows = [(None, "a", "en", 1, f"text {i % 3}", "x") for i in range(10)]
    found = check(spark, rows, rows)
    assert len(found) == 10 and all(r[-1] for r in found)
    changed = [(*r[:4], "other", "x") for r in rows]
    assert not any(r[-1] for r in check(spark, rows, changed))
