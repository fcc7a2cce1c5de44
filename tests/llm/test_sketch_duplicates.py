"""Components found by sketches against a comparison of all pairs, on texts made up for the test."""

import random
import re

import numpy as np
import pytest

from facetspark.llm import sketch_duplicates, sketches

ODD = [None, "", " \n ", "a", "A", "a b", "A\tB", "a b c", "x" * 50_000, "long " * 30_000, "two words " * 4]


def components(texts, width=2, percent=80):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[k : k + width]) for k in range(max(len(w) - width + 1, min(1, len(w))))})
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return [(i, len(s), r, r == i) for i, (s, r) in enumerate(zip(sets, root, strict=True))]


@pytest.mark.parametrize("block", [sketch_duplicates.BLOCK, 20 * sketch_duplicates.LEAST])
def test_components_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(sketch_duplicates, "BLOCK", block)
    rnd = random.Random(3)
    base = [rnd.choice("abcdefgh") + rnd.choice("ijklmnop") for _ in range(80)]
    texts = list(ODD)
    for _ in range(300):
        words = list(base)
        for _ in range(rnd.randint(0, 8)):
            words[rnd.randrange(80)] = str(rnd.randint(0, 30))
        texts.append(" ".join(words[: rnd.choice([80, 75, 70, 7, 6, 5])]))
    rows = [(i, t, 7, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id long, key string")
    assert sorted(map(tuple, sketch_duplicates.similar_documents(docs).collect())) == components(texts)


def test_no_documents_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert sketch_duplicates.similar_documents(spark.createDataFrame([], schema)).collect() == []
    same = spark.createDataFrame([(None, "a b c d e f"), (None, "a b c d e f"), (3, "A b c d e f")], schema)
    found = sketch_duplicates.similar_documents(same).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(-1, -1), (-1, -1), (3, -1)]


@pytest.mark.parametrize("size", [4, 30, 2000])
def test_equal_coordinates_measure_similarity(size):
    rnd = np.random.default_rng(size)
    shares = []
    for _ in range(50):
        a = rnd.integers(0, 1 << 63, size).astype(np.uint64)
        b = np.concatenate([a[: size // 2], rnd.integers(0, 1 << 63, size // 2).astype(np.uint64)])
        shares.append((sketches.sketch(a) == sketches.sketch(b)).mean())
    assert abs(np.mean(shares) - 1 / 3) < 0.03 and np.std(shares) < 0.06
