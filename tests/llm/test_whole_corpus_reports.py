"""Filter audit, packing by groups and collocations against plain versions on small tables with odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from starmart.llm import filter_audit, grouped_packing
from starmart.llm.bin_patterns import bin_patterns
from starmart.llm.collocations import collocations
from starmart.llm.text_tries import TextTrie
from starmart.llm.word_tokens import tokenizer_file

# Extra columns carry names that the operators use themselves.
DOCS = "doc_id long, text string, lang string, source string, part string, n long, id long, failed int, words string"


def _prose(seed: int, words: int) -> str:
    """Made-up text with few different words, so that phrases repeat."""
    draw = random.Random(seed)
    return " ".join(draw.choice(["red", "Blue", "sea", "sky", "sun", "of", "the", "ice,", "fog.", "été"]) for _ in range(words))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Texts made up for the tests: copies, nulls in every column, repeated rows, odd characters and a very long text."""
    texts = {i: _prose(i, 5 * i) for i in range(60)}
    texts |= {i: texts[50] for i in range(60, 90)}
    texts |= {90: None, 91: "", 92: " \n\t ", 93: "A\x01b A c, # d\x0bE", 94: texts[50] + " more", 95: texts[50][:-3], 96: _prose(9, 20_000)}
    texts |= {97: texts[30] + " $", 98: "DOES SHOUT " * 150, 99: "東京 " * 250}
    out = [(i, t, "xy"[i % 2] if i % 7 else None, "s1" if i % 3 else None) for i, t in texts.items()]
    out += [(None, texts[50], "x", "s2"), (None, None, None, None), out[12], out[12], (12, texts[50], "y", "s1"), (-5, texts[20], "x", "s1")]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, "clash", 1, 2, 3, "clash") for r in rows], DOCS).repartition(3)


def _audit(rows: list[tuple], good: set[int], toxic: set[int]) -> set[tuple]:
    first: dict[str, int] = {}
    for doc, text, *_ in rows:
        if doc is not None:
            first[text or ""] = min(first.get(text or "", doc), doc)
    judged = []
    for doc, text, _, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 2 * len(set(words)) < len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text)}
        fails |= {"D": bool(re.search(r"[#$%&*|]", text)), "E": doc is not None and first[text] < doc}
        judged.append((source or "", {f for f, failed in fails.items() if failed}, doc in good, doc in toxic))
    out = []
    for part in {j[0] for j in judged}:
        own, taken = [j[1:] for j in judged if j[0] == part], Counter()
        for order in permutations("ABCDE"):
            for i, f in enumerate(order):
                removed = [d for d in own if f in d[0] and not d[0] & set(order[:i])]
                taken[f] += len(removed)
                out.append((
                    part, "".join(order), i + 1, sum(not d[0] & set(order[: i + 1]) for d in own), len(removed),
                    sum(f in d[0] for d in own) - len(removed), sum(d[0] == {f} for d in own), sum(d[1] for d in removed), sum(d[2] for d in removed),
                ))
        out = [(*r, taken[r[1][r[2] - 1]]) if r[0] == part else r for r in out]
    return set(out)


@pytest.mark.parametrize("region_bytes", [300, filter_audit.REGION_BYTES])
def test_filter_audit_equals_running_every_order(spark, docs, rows, region_bytes):
    marks = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 99, 3)] + [(6, None, None), (6, 1, 0), (None, 1, 1)]
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    got = filter_audit.audit_filters(docs, labels, region_bytes=region_bytes)
    good, toxic = {i for i, q, _ in marks if q and i is not None}, {i for i, _, t in marks if t and i is not None}
    assert {tuple(r) for r in got.collect()} == _audit(rows, good, toxic)


def test_filter_audit_of_empty_tables(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(docs.limit(0), labels).count() == 0
    assert filter_audit.audit_filters(docs, labels).where("good_lost + toxic_lost > 0").count() == 0


def test_a_trie_keeps_the_least_value_of_every_text():
    draw, trie, least = random.Random(5), TextTrie(), {}
    for value in draw.sample(range(3000), 3000):
        text = bytes(draw.choices(b"ab", k=draw.randint(0, 12)))
        trie.add(text, value)
        least[text] = min(least.get(text, value), value)
    assert dict(trie) == least and len(list(trie)) == len(least)


def test_packing_by_groups_keeps_every_token_and_wastes_little(spark, docs, rows):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_file())
    library.encode_special_tokens = True
    length, expected = 256, Counter()
    for doc, text, *_ in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], np.uint32)
        expected.update((doc, i, s, ids[s : s + length].tobytes()) for i, s in enumerate(range(0, len(ids), length)))
    got = grouped_packing.pack_documents(docs, tokenizer_file(), length).collect()
    assert Counter((r["doc_id"], r["piece"], r["start"], bytes(r["ids"])) for r in got) == expected
    sequences = defaultdict(list)
    for r in got:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for own in sequences.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert [at for at, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= length
    assert len(sequences) <= 1.02 * sum(r["length"] for r in got) / length + 1
    assert grouped_packing.pack_documents(docs.limit(0), tokenizer_file()).count() == 0


def test_patterns_hold_all_items_in_nearly_the_fewest_bins():
    patterns = bin_patterns(np.array([60, 50, 40, 34]), np.array([100, 50, 100, 90]), 100)
    assert sum(times for _, times in patterns) == pytest.approx(100 + 25 + 45, rel=0.01)
    assert all(p @ [60, 50, 40, 34] <= 100 for p, _ in patterns)
    held = sum(np.maximum(p, 0) * times for p, times in patterns)
    assert (held >= np.array([100, 50, 100, 90]) - 1e-6).all()


@pytest.mark.parametrize(("least", "most"), [(3, 2000), (30, 5)])
def test_collocations_equal_a_count_of_all_phrases(docs, rows, least, most):
    count: Counter = Counter()
    total: Counter = Counter()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for _, text, lang, _ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            total[lang or "und"] += len(words)
            count.update((lang or "und", words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    within: Counter = Counter()
    frequent = {p: n for p, n in count.items() if n >= least}
    for (lang, words), n in frequent.items():
        for i in range(len(words)):
            for j in range(i + 1, len(words) + 1):
                if j - i < len(words):
                    within[lang, words[i:j]] = max(within[lang, words[i:j]], n)
    found = defaultdict(list)
    for (lang, words), a in frequent.items():
        if len(words) > 1 and 100 * within[lang, words] < 80 * a:
            cuts = [(count[lang, words[:k]], count[lang, words[k:]]) for k in range(1, len(words))]
            score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
            found[lang].append((-score, -a, " ".join(words).encode(), left, right))
    expected = {
        (lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
        for lang, own in found.items() for rank, (score, a, phrase, left, right) in enumerate(sorted(own)[:most], 1)
    }
    assert expected and {tuple(r) for r in collocations(docs, least, most).collect()} == expected
    assert collocations(docs.limit(0)).count() == 0
