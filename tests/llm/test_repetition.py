"""Runs of words against a search of all periods, on texts made up for the test."""

import random

from facetspark.llm import repetition


def runs_of(words, times=4, shortest=6):
    found = {}
    for p in range(1, len(words) // times + 1):
        i = 0
        while i < len(words) - p:
            j = i
            while j < len(words) - p and words[j] == words[j + p]:
                j += 1
            if j > i and j - i + p >= max(shortest, times * p):
                found.setdefault((i, j - i + p), p)
            i = j + 1
    return sorted((start, length, p) for (start, length), p in found.items())


def test_runs_equal_brute_force(spark):
    rnd = random.Random(5)
    texts = [None, "", " \n ", "a", "A a A a A a a", "x " * 30_000, "ab c " * 6, "one two three " * 9]
    for _ in range(600):
        n, letters = rnd.randint(0, 60), "abcdefgh"[: rnd.choice([1, 2, 3, 5])]
        words = [rnd.choice(letters) for _ in range(n)]
        start, period = rnd.randrange(n + 1), rnd.randint(1, 9)
        words = [w if i < start + period else words[start + (i - start) % period] for i, w in enumerate(words)]
        texts.append(rnd.choice([" ", "\t", " \r\n"]).join(words))
    rows = [(i if i % 9 else None, t, "a") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").coalesce(1)
    for row, (doc_id, text, _) in zip(repetition.repeated_runs(docs).collect(), rows, strict=True):
        words = [w.decode() for w in (text or "").encode().split()]
        want = runs_of(words) if len(words) < 1000 else [(0, 30_000, 1)]
        repeats = {i for s, n, p in want for i in range(s + p, s + n)}
        assert (row.doc_id, [tuple(r) for r in row.runs]) == (doc_id, want)
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in repeats)


def test_the_run_that_repeats_most_is_reported(spark):
    docs = spark.createDataFrame([(1, "a b " * 4 + "c " * 6 + "d " * 7), (2, "a b c")], "doc_id long, text string")
    first, second = repetition.describe_runs(repetition.repeated_runs(docs)).orderBy("doc_id").collect()
    assert tuple(first)[:6] == (1, 3, 14, 7, 1, 7000)
    assert tuple(second)[:6] == (2, 0, None, None, None, None)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repetition.describe_runs(repetition.repeated_runs(docs)).collect() == []
