"""The training-data operators against plain versions, on small rows made up for the tests."""

import hashlib
import os
import random
import re
from array import array

import numpy as np
import pytest
from pyspark.sql import functions as F

from facetspark.llm import fingerprints, language, neighbours, ordinal, packing, quality, secret_scan, toxicity
from facetspark.llm.bpe_codec import chunked_codec, encoding_digests
from facetspark.llm.near_duplicates import near_duplicates, one_of_each
from facetspark.llm.sampling import sample_per_label
from facetspark.llm.token_counts import count_tokens
from facetspark.llm.tokens import byte_level_encoder, default_folder
from facetspark.tables import new_output_dir

DOCS = "doc_id long, text string, component long, content string"


def documents(spark, texts):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(texts)], DOCS)


ODD = [None, "", "  \n ", "a", "A  b", "12 34", "long " * 30_000, "x" * 50_000, "same words here", "same words here"]


def components(texts):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[k : k + 5]) for k in range(max(len(w) - 4, min(1, len(w))))})
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return [(i, len(s), r) for i, (s, r) in enumerate(zip(sets, root, strict=True))]


def test_near_duplicates_equal_brute_force(spark):
    rnd = random.Random(3)
    base = [rnd.choice("abcdefgh") for _ in range(60)]
    texts = list(ODD)
    for _ in range(250):
        words = list(base)
        for _ in range(rnd.randint(0, 4)):
            words[rnd.randrange(60)] = rnd.choice("abcdefghij") + str(rnd.randint(0, 30))
        texts.append(" ".join(words[: rnd.choice([60, 55, 50, 7, 5, 4, 3])]))
    docs = documents(spark, texts)
    want = components(texts)
    assert sorted(map(tuple, near_duplicates(docs).collect())) == want
    kept = one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, _, c in want if i == c]


def test_winnowing_keeps_the_rightmost_smallest_hash(spark):
    rnd = random.Random(5)
    docs = documents(spark, ["".join(rnd.choice("ab é漢😀") for _ in range(rnd.randint(0, 300))) for _ in range(60)])
    grams = F.transform(
        F.sequence(F.lit(1), F.greatest(F.char_length("text") - 9, F.lit(1))),
        lambda i: F.xxhash64(F.encode(F.substring("text", i, F.lit(10)), "UTF-32")).bitwiseAND(F.lit(2**31 - 1)),
    )
    found = fingerprints.positions(fingerprints.fingerprint(F.col("text")))
    for row in docs.select(grams.alias("g"), found.alias("p")).collect():
        want = set()
        for s in range(-31, len(row.g)):  # at both ends the windows hold fewer hashes
            first = max(s, 0)
            window = row.g[first : s + 32]
            want.add((min(window), first + max(k for k, h in enumerate(window) if h == min(window))))
        assert {(p.hash, p.position) for p in row.p} == want


def test_documents_meet_the_next_one(spark):
    docs = documents(spark, ODD).repartition(4)
    rows = {r.doc_id: r for r in fingerprints.compare_versions(fingerprints.in_order(docs).withColumn("edited", F.col("next_text"))).collect()}
    for i, text in enumerate(ODD):
        following = ODD[(i + 1) % len(ODD)] or ""
        assert rows[i].n_chars == len(text or "")
        assert rows[i].edited_sha256 == hashlib.sha256(following.encode()).hexdigest()
        assert rows[i].near_next == rows[i].near_edited
    assert rows[8].near_next == 1.0 and rows[8].fingerprint == rows[9].fingerprint


def test_half_edited_texts_stay_alike_without_spaces_and_when_short(spark):
    rnd = random.Random(9)
    letters = ["".join(map(chr, range(0x4E00, 0x5E00))), "".join(map(chr, range(0xE01, 0xE2F))), "abcdefghijklmnop"]
    texts = ["".join(rnd.choices(letters[i % 3], k=n)) for i, n in enumerate([20, 25, 40, 83, 84, 85, 90, 300, 2000] * 3)]
    texts += ["one\tword\nper\tline\n" * 9, "just four short words", "a few more words here, then a stop."]
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(F.left("text", F.char_length("text") - half), F.left("next_text", half))
    rows = fingerprints.compare_versions(fingerprints.in_order(documents(spark, texts)).withColumn("edited", edited)).collect()
    assert all(r.near_edited > 0 for r in rows), [r.doc_id for r in rows if not r.near_edited]
    assert all(r.near_next == 0 for r in rows)


def test_plans_use_every_piece_once():
    for seed in range(10):
        rnd = random.Random(seed)
        counts = {rnd.randint(1, 100): rnd.randint(1, 50) for _ in range(rnd.randint(1, 80))}
        used = dict.fromkeys(counts, 0)
        for lengths, times in packing.plan_sequences(counts, 100):
            assert sum(lengths) <= 100
            for n in lengths:
                used[n] += times
        assert used == counts


def test_sequences_are_gapless(spark):
    path = os.path.join(default_folder(), "byte_bpe_50k.json")
    places: dict[int, list] = {}
    rows = packing.pack_documents(documents(spark, ODD), path).collect()
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in places.values():
        assert [o for o, _ in sorted(pieces)] == list(np.cumsum([0] + [n for _, n in sorted(pieces)])[:-1])
        assert sum(n for _, n in pieces) <= 1024
    assert {r.doc_id for r in rows} == set(range(len(ODD)))


def test_packed_pieces_hold_the_ids_of_their_documents(spark):
    path = os.path.join(default_folder(), "byte_bpe_50k.json")
    encode, found = byte_level_encoder(path), {}
    rows = packing.pack_documents(documents(spark, ODD).repartition(3), path).collect()
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert len(r.ids) == 4 * r.length and r.start * 4 == len(found.get(r.doc_id, b""))
        found[r.doc_id] = found.get(r.doc_id, b"") + r.ids
    assert found == {i: encode(t) + np.uint32(2).tobytes() for i, t in enumerate(ODD)}


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_those_of_the_library(name):
    from tokenizers import Tokenizer

    path = os.path.join(default_folder(), name)
    library = Tokenizer.from_file(path)
    encode = byte_level_encoder(path) if name.startswith("byte") else chunked_codec(path).encode
    rnd = random.Random(1)
    signs = [*"  \n\t ab'sé́ß漢!?#12½²\x85ſKİΣ😀", "<|endoftext|>", "  ", "'ll", "the ", "word. "]
    for _ in range(3000):
        text = "".join(rnd.choice(signs) for _ in range(rnd.choice([2, 9, 60, 400])))
        assert encode(text) == array("I", library.encode(text, add_special_tokens=False).ids).tobytes(), text


def test_letters_that_gain_a_mark_are_joined_with_the_stop():
    from tokenizers import Tokenizer

    path = os.path.join(default_folder(), "word_bpe_49k.json")
    library, encode = Tokenizer.from_file(path), chunked_codec(path).encode
    for word in ["HEPSİ", "İ", "\u0958", "a\u0958", "\ufb2a", "\ufb2aא", "ΣΑΣ", "é", "word"]:
        for text in (word + ".", word + ",", f"a {word}. {word}, b"):
            assert encode(text) == array("I", library.encode(text, add_special_tokens=False).ids).tobytes(), text


def test_counts_come_from_the_cache(spark):
    path = os.path.join(default_folder(), "byte_bpe_50k.json")
    cache = new_output_dir(spark, "counts")
    encode = byte_level_encoder(path)
    for texts in (ODD[:6], ODD):
        rows = {r.doc_id: r for r in count_tokens(documents(spark, texts), path, cache).collect()}
        assert [rows[i].n_tokens for i in range(len(texts))] == [len(encode(t)) // 4 for t in texts]
    assert spark.read.parquet(cache).count() == len({t or "" for t in ODD})  # nothing was encoded twice


def test_encoding_of_odd_texts(spark):
    path = os.path.join(default_folder(), "word_bpe_49k.json")
    rows = {r.doc_id: r for r in encoding_digests(documents(spark, ODD), path).collect()}
    assert rows[0].n_tokens == rows[1].n_tokens == 0 and len(rows) == len(ODD)


def test_secrets_equal_a_full_scan():
    # made-up credentials
    rnd = random.Random(2)
    signs = ["token", "Secret", "api_key", "APIKEY", "=", ":", " ", '"', "AKIA", "ABCDEFGH12345678", "abc123"]
    signs += ["deadbeef" * 3, "é", "ſecret", "İ", "x"]
    assign = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    for _ in range(5000):
        text = "".join(rnd.choice(signs) for _ in range(rnd.randint(0, 14)))
        want = [(m.start(), m.end(), "assign") for m in assign.finditer(text) if len(m[1]) >= 6]
        want += [(m.start(), m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        want += [(m.start(), m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert sorted(want) == sorted(secret_scan.find_secrets(text))
    body = "a1B2c3D4e5" * 3
    good = "ghp_" + body + secret_scan.base62_crc32(body)
    assert secret_scan.mask_text(f"key {good}.") == "key [secret]."
    assert secret_scan.find_secrets("ghp_" + body + "000000") == []


def test_ordinal_grades_of_held_out_rows():
    rnd = np.random.default_rng(4)
    grade = rnd.integers(0, 4, 900)
    names = [np.unique(np.append(rnd.integers(100, 140, 8), np.arange(g))).astype(np.uint64) for g in grade]
    values = [np.ones(len(n), np.float32) for n in names]
    model = ordinal.fit(names[:600], values[:600], grade[:600], l1=1e-4, steps=300)
    assert (np.diff(model.thresholds) >= 0).all()
    found = np.array([model.above(x).sum() for x in zip(names[600:], values[600:], strict=True)])
    assert np.corrcoef(found, grade[600:])[0, 1] > 0.9


def test_classifiers_take_odd_rows(spark):
    docs = documents(spark, ODD)
    none = spark.createDataFrame([], "doc_id long, grade int")
    assert toxicity.rate_severity(docs, toxicity.fit_severity(docs, none)).filter("toxic").count() == 0
    assert quality.rate_quality(docs, quality.fit_quality(docs, none)).filter("keep").count() == len(ODD)


def test_languages_of_held_out_documents(spark):
    rnd = random.Random(6)
    words = {"aa": ["kala", "maja", "tuli"], "bb": ["brot", "wurst", "stern"], "cc": ["queso", "fuego", "cielo"]}
    rows = [(i, " ".join(rnd.choices(words[k], k=12)), k) for i in range(300) for k in [rnd.choice("abc") * 2]]
    rows += [(900 + i, t, "aa") for i, t in enumerate([None, "", "12 ½"])]
    found = language.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    found = {r.doc_id: r for r in found.collect()}
    assert all(found[i].lang_pred == k for i, _, k in rows if i < 900 and found[i].held_out)
    assert {found[i].lang_pred for i in (900, 901, 902)} == {language.UNDETERMINED}


def test_two_languages_are_told_apart(spark):
    words = {"aa": ["kala", "maja", "tuli"], "bb": ["brot", "wurst", "stern"]}
    rnd = random.Random(7)
    rows = [(i, " ".join(rnd.choices(words[k], k=12)), k) for i in range(200) for k in [rnd.choice("ab") * 2]]
    found = language.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert {(r.doc_id, r.lang_pred) for r in found.collect()} == {(i, k) for i, _, k in rows}


def test_codewords_differ():
    for n in range(2, 60):
        code = language.codewords(n)
        assert len(np.unique(code, axis=0)) == n and (np.abs(code.sum(0)) < n).all()


def test_neighbours_find_most_of_the_nearest(spark):
    rnd = np.random.default_rng(8)
    x = rnd.standard_normal((600, 16))
    x[300:] = x[:300] + 0.3 * rnd.standard_normal((300, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(700, None), (701, [0.0] * 16), (702, [float("nan")] * 16), (703, [None] * 16)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(vectors, vectors.filter("vec_id % 10 = 0")).collect()
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    close = unit @ unit.T - 3 * np.eye(len(x))
    want = {(q, int(v)) for q in range(0, 600, 10) for v in np.argsort(-close[q])[:5]}
    assert len(want & {(r.query_id, r.vec_id) for r in found}) >= 0.9 * len(want)
    assert all(abs(r.score - close[r.query_id, r.vec_id]) < 1e-12 for r in found)


@pytest.mark.parametrize("n", [3, 6])
def test_small_tables_give_all_neighbours(spark, n):
    x = np.random.default_rng(n).standard_normal((n, 16))
    x[1] = -x[0]
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(vectors, vectors).collect()
    assert sorted((r.query_id, r.vec_id) for r in found) == [(a, b) for a in range(n) for b in range(n) if a != b]


def test_samples_hold_the_rows_with_the_smallest_hashes_of_each_label(spark):
    rows = spark.range(5_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 50 == 0, 1).otherwise(0).alias("grade"))
    hashed = rows.withColumn("h", F.xxhash64("doc_id")).collect()
    want = {r.doc_id for g in (0, 1) for r in sorted((r for r in hashed if r.grade == g), key=lambda r: r.h)[:300]}
    got = [r.doc_id for r in sample_per_label(rows, "grade", 300).collect()]
    assert len(got) == 400 and set(got) == want


def test_one_of_each_tells_rows_apart_without_ids(spark):
    words = " ".join(f"word{i}" for i in range(60))
    rows = [(None, words), (None, words + " more"), (None, words + " more"), (4, "else"), (4, words + " and more"), (4, None)]
    kept = one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    groups = [words in (r.text or "") for r in kept]
    assert sum(groups) == 1 and len(kept) == 3
