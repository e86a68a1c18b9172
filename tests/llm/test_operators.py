"""Each operator against a plain version of itself on small tables, odd rows included."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starmart.llm import (
    byte_tokens, curve_packing, language_models, licences, near_duplicates, ordinal_quality, quality_rules, url_lists, vector_search, wavelet_shards,
)
from starmart.llm.components import components
from starmart.llm.near_duplicates import near_duplicate_groups
from starmart.llm.rare_shingles import candidates_between_groups
from starmart.llm.word_tokens import tokenizer_file

DOCS = "doc_id long, text string, lang string, id string, row int, n double"


def _prose(seed: int, words: int, syllables: str) -> str:
    """Made-up text of one made-up language."""
    draw = random.Random(seed)
    parts = syllables.split()
    return " ".join("".join(draw.choices(parts, k=draw.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Texts made up for the tests: two languages, copies, nulls, odd characters and one very long text."""
    found: dict[int, str | None] = {i: _prose(i, 80 + i, "an er the ou st ing") for i in range(20)}
    found |= {i: _prose(i, 80 + i, "ão ques nh lê ço mu") for i in range(20, 40)}
    found |= {40: None, 41: "", 42: " \n\t ", 43: "one two", 44: "!!! ... ???", 45: "Σ İstanbul naïve 東京 it's 2²  x\x1f<|endoftext|>"}
    found |= {46: found[3], 47: found[3].replace("\n", " ").upper(), 48: found[19] + " added", 49: _prose(49, 30_000, "an er the ou")}
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "a" if i < 20 else "b" if i < 40 else None, "clash", 1, 1.0) for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def _words(text: str | None, kind: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return re.findall(kind, (text or "").translate(lower))


def test_nearest_vectors_equal_a_full_comparison(spark):
    draw = random.Random(1)
    rows = [(i, [draw.uniform(-1, 1) for _ in range(6)]) for i in range(300)]
    rows += [(i, rows[0][1]) for i in range(300, 330)] + [(400, None), (401, [float("nan")] * 6), (402, [None, 1.0]), (403, [0.5])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = vector_search.top_k(vectors, vectors.where("vec_id % 100 = 0"), k=10).collect()
    usable = {i: np.floor(1024 * np.array(v + [0.0] * (6 - len(v)), np.float32).astype(float)).astype(int) for i, v in rows if i not in (400, 401, 402)}
    expected = set()
    for q in (0, 100, 200, 300):
        scores = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:10]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)}
    assert {tuple(r) for r in got} == expected
    assert vector_search.top_k(vectors.limit(0), vectors.limit(0)).count() == 0


def test_copies_of_query_vectors_are_never_broadcast(spark):
    vectors = spark.range(300).select(F.col("id").alias("vec_id"), F.array(F.rand(1), F.rand(2)).alias("embedding"))
    found = vector_search.top_k(vectors, vectors.where("vec_id % 100 = 0"), k=3)
    plan = found._jdf.queryExecution().sparkPlan().toString()
    meetings = [line for line in plan.splitlines() if "Join" in line and "[group#" in line]
    assert len(meetings) == 2 and all("SortMergeJoin" in line for line in meetings), meetings


def test_no_link_is_lost_where_many_documents_are_alike(spark):
    """Pairs of texts made up for the test that share half of their words with all others, but only each other are linked."""
    draw, common, rows = random.Random(8), " ".join(f"c{i}" for i in range(120)), []
    for i in range(400):
        own = [f"w{i}x{j}" for j in range(80)]
        rows.append((2 * i, f"{common} {' '.join(own)}"))
        own[draw.randrange(5, 75)] = own[draw.randrange(5, 75)] = "edited"
        rows.append((2 * i + 1, f"{common} {' '.join(own)}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    signatures = docs.select(F.col("doc_id").alias("id"), "text")
    sets = signatures.mapInArrow(near_duplicates._sets, "id long, shingles binary")
    none = spark.createDataFrame([], "node long, component long")
    pairs = {tuple(r) for r in candidates_between_groups(sets, none, 85).collect()}
    assert {(2 * i + 1, 2 * i) for i in range(400)} <= pairs and len(pairs) < 2000
    got = near_duplicate_groups(docs, percent=85).collect()
    assert {r["id"]: r["component_id"] for r in got} == {i: i - i % 2 for i in range(800)}


@pytest.mark.parametrize("case", ["few", "large", "repeated", "beyond 64 bits"])
def test_nearest_vectors_of_unusual_tables(spark, case):
    draw, k = random.Random(3), 10
    size = {"large": 1e6, "beyond 64 bits": 1e30}.get(case, 1.0)
    rows = [(i, [draw.uniform(-size, size) for _ in range(4)]) for i in range(3 if case == "few" else 40)]
    if case == "repeated":
        rows += [rows[0], rows[0], rows[5]]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(2)
    got = vector_search.top_k(vectors, vectors.where("vec_id < 2"), k).collect()
    end = 2**63
    whole = [(i, [max(-(end - 1024), min(end - 1024, int(np.floor(1024 * x)))) for x in v]) for i, v in rows]
    expected = []
    for q in (0, 1):
        own = dict(whole)[q]
        scores = sorted((-max(-end, min(end - 1, sum(x * y for x, y in zip(own, v)))), i) for i, v in whole if i != q)
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    assert sorted(map(tuple, got)) == expected


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 140)}}


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_equal_a_comparison_of_all_pairs(docs, texts, percent):
    sets = {}
    for i, t in texts.items():
        w = _words(t)
        sets[i] = {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    got = {r["id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicate_groups(docs, percent=percent).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_pipeline_keeps_one_of_two_copies_that_share_four_fifths(spark):
    words = _prose(70, 104, "an er the ou st ing").split()
    words = [f"{w}{i}" for i, w in enumerate(words)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:50] + ["changed"] + words[51:80] + ["again"] + words[81:])), (3, _prose(71, 104, "an er the ou"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["doc_id"] for r in corpus_pipeline.near_duplicates(spark, docs, "").collect()} == {1, 3}


def test_languages_are_told_apart_on_held_out_texts(docs, texts):
    learned = docs.where("doc_id % 4 != 2")
    models = language_models.calibrate(language_models.learn(learned), learned)
    got = {r["doc_id"]: r for r in language_models.identify_languages(docs, models).collect()}
    assert len(got) == len(texts)
    assert all(got[i]["lang_pred"] == ("a" if i < 20 else "b") and got[i]["accepted"] for i in range(40))
    assert all(got[i]["lang_pred"] == "und" and got[i]["score"] == 0 for i in (40, 41, 42, 44))
    assert {r["lang_pred"] for r in language_models.identify_languages(docs, language_models.learn(docs.limit(0))).collect()} == {"und"}


def test_letters_beyond_16_bits_are_letters(spark, docs):
    """U+20020 and U+10020 end in the same 16 bits as a space."""
    odd = spark.createDataFrame([(1, "\U00020020"), (2, "\U00020020\U00020021 " * 9), (3, "\U0001F600 1 "), (4, "\U00010420")], "doc_id long, text string")
    got = {r["doc_id"]: r["lang_pred"] for r in language_models.identify_languages(odd, language_models.learn(docs)).collect()}
    assert got[3] == "und" and "und" not in (got[1], got[2], got[4])


def test_language_stage_keeps_documents_without_an_id(spark, docs, texts):
    rows = [(None, texts[1], "a"), (None, texts[21], "b"), (7, texts[2], "a"), (7, texts[2], "a"), (8, None, None), (9, "123", "a")]
    odd = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.language(spark, odd, "").collect()
    assert sorted(str(r["doc_id"]) for r in kept) == ["7", "7", "None", "None"]


def test_language_model_shares_sum_to_one(docs):
    model = language_models.learn(docs)["a"]
    context = np.uint64(ord("t") << 32 | ord("h") << 16 | ord("e"))
    letters = np.arange(1 << 16, dtype=np.uint64)
    assert model.probability(context << np.uint64(16) | letters).sum() == pytest.approx(1, abs=1e-6)


def test_language_models_stay_within_their_bound(docs):
    models = language_models.learn(docs, most=150)
    full = language_models.learn(docs)["a"]
    assert len(full.shares[4][0]) > 150
    for model in models.values():
        assert all(len(keys) <= 150 for part in (model.shares, model.backs) for keys, _ in part.values())
    context = np.uint64(ord("t") << 32 | ord("h") << 16 | ord("e"))
    letters = np.arange(1 << 16, dtype=np.uint64)
    assert models["a"].probability(context << np.uint64(16) | letters).sum() == pytest.approx(1, abs=1e-6)
    got = {r["doc_id"]: r["lang_pred"] for r in language_models.identify_languages(docs, models).collect()}
    assert all(got[i] == ("a" if i < 20 else "b") for i in range(40))


def test_rare_languages_get_a_limit_of_their_own(spark, texts):
    """Two texts among 20,000 of another language; the last text is made up of random letters."""
    common = [(i, texts[i % 20][:100], "a") for i in range(20_000)]
    rare = [(i, texts[20 + i % 20], "b") for i in (20004, 20005)]
    learned = spark.createDataFrame(common + rare, "doc_id long, text string, lang string")
    models = language_models.calibrate(language_models.learn(learned), learned)
    draw = random.Random(5)
    noise = "ão" + "".join(draw.choices("çêãõqzxkwvjy", k=400))
    new = spark.createDataFrame([(1, texts[39]), (2, noise)], "doc_id long, text string")
    got = {r["doc_id"]: (r["lang_pred"], r["accepted"]) for r in language_models.identify_languages(new, models).collect()}
    assert got == {1: ("b", True), 2: ("b", False)}


def test_quality_grades_separate_held_out_texts(spark):
    rows = [(i, _prose(i, 60, "an er the ou") + (" @@@ ###" * 20 if i % 3 == 0 else " awful" if i % 3 == 1 else "")) for i in range(300)]
    docs = spark.createDataFrame(rows + [(900, None), (901, "")], "doc_id long, text string")
    ratings = spark.createDataFrame([(i, i % 3) for i in range(200)] + [(5000, 1), (1, None)], "doc_id long, grade int")
    model = ordinal_quality.fit(docs, ratings)
    assert (np.diff(model.thresholds) >= 0).all()
    got = {r["doc_id"]: r["expected_grade"] for r in ordinal_quality.grade_documents(docs, model).collect()}
    means = [np.mean([got[i] for i in range(200, 300) if i % 3 == g]) for g in range(3)]
    assert len(got) == 302 and means[0] < means[1] < means[2]
    blank = ordinal_quality.fit(docs, ratings.limit(0))
    assert all(r["selected"] for r in ordinal_quality.grade_documents(docs, blank).collect())


def test_licence_phrases_are_all_found(spark):
    rows = [
        (1, "Under the MIT License. mit\nlicense, MIT-License"), (2, "GNU General Public License, Apache License"), (3, None), (4, "mit licence"),
        (5, "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"), (6, "CC BY-NC 4.0 " * 50), (7, ""),
    ]
    got = {r["doc_id"]: r for r in licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1]["n_base"], got[1]["first_word"], got[1]["last_word"], got[1]["base_labels"]) == (3, 2, 6, "mit")
    assert got[2]["labels"] == "apache,gpl" and got[4]["labels"] == "" and got[6]["n_base"] == 50
    assert got[5]["base_labels"] == "" and got[5]["labels"] == "mit" and got[5]["score"] == 1
    assert (got[3]["n_words"], got[3]["n_base"], got[3]["first_word"]) == (0, 0, None) and len(got) == 7


def test_quality_measures_and_binomial_tail(spark, docs, texts):
    got = {r["doc_id"]: r for r in quality_rules.measure(docs).collect()}
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        windows = [tuple(w[j : j + 3]) for j in range(len(w) - 2)]
        counts = {x: windows.count(x) for x in set(windows)} if len(w) < 1000 else None
        assert got[i]["n_words"] == len(w) and got[i]["word_chars"] == sum(map(len, w))
        if counts is not None:
            covered = {j + k for j, x in enumerate(windows) if counts[x] > 1 for k in range(3)}
            assert got[i]["n_repeat_words"] == len(covered)
    from math import comb

    cases = [(0, 50), (3, 400), (1, 15), (30, 3000)]
    tail = quality_rules.binomial_tail
    from pyspark.sql import functions as F

    rows = spark.createDataFrame(cases, "x long, n long").select("x", "n", tail(F.col("x"), F.col("n"), 0.1).alias("p")).collect()
    for x, n, p in rows:
        assert p == pytest.approx(sum(comb(n, j) * 0.1**j * 0.9 ** (n - j) for j in range(x + 1)) if x < 0.1 * n else 1, rel=1e-6)


def test_proven_cutoffs_reject_few_good_documents(spark):
    noisy = "word ### word ### " * 40
    rows = [(i, _prose(i, 60, "an er the ou st") if i % 10 else noisy + str(i), "a") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 10 > 0), 0) for i in range(4000)], "doc_id long, quality int, toxic int")
    got = quality_rules.judge(docs, labels).where("not base_failed").collect()
    assert all(r["kept"] for r in got if r["doc_id"] % 10)


def test_noisy_documents_are_rejected_in_small_languages_too(spark):
    """Texts made up for the test; every tenth has symbols after its words."""
    def text(i: int) -> str:
        words = _prose(i, 60, "an er the ou st")
        return words if i % 10 else words.replace(" ", "### ")

    rows = [(i, text(i), "a" if i < 2500 else "b") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 10 > 0), 0) for i in range(3000)], "doc_id long, quality int, toxic int")
    got = {r["doc_id"]: r for r in quality_rules.judge(docs, labels).collect()}
    assert not any(r["base_failed"] for r in got.values())
    assert {i for i, r in got.items() if not r["kept"]} == set(range(0, 3000, 10))


def _library_ids(text: str | None) -> list[int]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file())
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_token_shards_round_trip(spark, docs, texts):
    folder = wavelet_shards.write_shards(docs, tokenizer_file(), shard_tokens=2000)
    start, expected = 0, set()
    for i in sorted(texts):
        ids = np.array([*_library_ids(texts[i]), 1], "<u4")
        expected.add((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert {tuple(r) for r in wavelet_shards.read_documents(spark, folder).collect()} == expected


def test_wavelet_matrix_answers_without_unpacking():
    ids = np.random.default_rng(3).integers(0, 700, 3000).astype(np.uint32)
    matrix = wavelet_shards.WaveletMatrix.of(ids)
    assert (matrix.tokens() == ids).all()
    for i in (0, 511, 512, 1777, 2999):
        assert matrix.token(i) == ids[i]
    places = np.flatnonzero(ids == ids[9])
    assert matrix.count(int(ids[9])) == len(places) and matrix.count(int(ids[9]), 1000) == (places < 1000).sum()
    assert [matrix.find(int(ids[9]), k) for k in range(len(places) + 1)] == [*places, None]
    assert matrix.count(5000) == 0


def test_packing_covers_every_token_once(docs, texts):
    pieces = curve_packing.pack(docs, tokenizer_file(), length=512).collect()
    for i, t in texts.items():
        own = sorted((r["start"], r["ids"]) for r in pieces if r["doc_id"] == i)
        assert np.frombuffer(b"".join(ids for _, ids in own), "<u4").tolist() == [*_library_ids(t), 2]
    ends: dict[int, int] = {}
    for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert sum(n != 512 for n in ends.values()) <= 1


def test_curve_steps_to_neighbouring_cells():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), axis=-1).reshape(-1, 3)
    keys = curve_packing.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_byte_tokens_equal_the_library(docs, texts):
    import tiktoken

    ranks = byte_tokens.read_ranks(byte_tokens.rank_file(os.environ["TOKENIZER_DIR"]))
    library = tiktoken.Encoding("own", pat_str=byte_tokens.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for r in byte_tokens.encode_documents(docs, byte_tokens.rank_file()).collect():
        text = texts[r["doc_id"]] or ""
        assert np.frombuffer(r["ids"], "<u4").tolist() == library.encode_ordinary(text)
        assert hashlib.sha256(r["decoded"]).digest() == hashlib.sha256(text.encode()).digest()


def test_captures_meet_the_entries_of_their_time(spark):
    day = lambda d: datetime(2024, 1, d)
    entries = spark.createDataFrame(
        [("Spam.example", True, day(5)), ("spam.example", False, day(9)), ("ok.example/ads", True, day(2)), ("ok.example/ads", True, day(2)), (None, True, day(1))],
        "pattern string, listed boolean, at timestamp",
    )
    cases = [
        (1, "http://www.SPAM.example:80/x?q=1", day(5), True), (1, "http://spam.example/", day(4), False), (2, "spam.example", day(9), False),
        (3, "https://ok.example/ads/1.html", day(3), True), (4, "https://ok.example/adsense", day(3), False), (5, None, day(3), False),
        (6, "http://spam.example", None, False), (7, "http://notspam.example/", day(6), False), (8, "", day(6), False),
    ]
    captures = spark.createDataFrame([c[:3] for c in cases], "page_id long, url string, fetched_at timestamp")
    got = url_lists.judge_captures(captures, entries).collect()
    assert sorted((r["page_id"], str(r["url"]), r["blocked"]) for r in got) == sorted((c[0], str(c[1]), c[3]) for c in cases)
