"""Lexical search, fingerprint links and periodic runs against brute force, on small rows made up for the test."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from forumlens.llm import language_id, lexical_search, periodic_runs, simhash_join

SCHEMA = "doc_id long, text string, m long, bag string, print string, runs string"


def table(spark, rows):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 7, "b", "p", "r") for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    words = [f"{a}{b}" for a in "abcdefgh" for b in ("", "n", "ür", "9")]
    base = [" ".join(rng.choices(words, k=rng.randrange(20, 200))) for _ in range(12)]
    found = []
    for _ in range(250):
        text = rng.choice(base).split()
        for _ in range(rng.choice([0, 0, 1, 1, 3])):
            text[rng.randrange(len(text))] = rng.choice(words)
        found.append(" ".join(text))
    odd = [None, "", " \n", "A.a-A", "one", "ONE", "é" * 5000, "x " * 9000, base[0].upper(), "\x00a\x7fb", "a b"]
    return [(i * 3, t) for i, t in enumerate(found + odd)]


def test_search_equals_a_score_of_every_document(spark, rows):
    items = [(1, "An en, AN a9!"), (2, "ür"), (2, "hür cn"), (3, None), (4, "unknown"), (5, "a b c d e f g h")]
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

    def terms(text):
        return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in pattern.findall(text or "")]

    bags = {i: Counter(terms(t)) for i, t in rows}
    n_docs, n_terms = sum(bool(b) for b in bags.values()), sum(sum(b.values()) for b in bags.values())
    expected = []
    for item_id, text in items:
        scores = []
        for doc_id, bag in bags.items():
            m, score = 10 + 90 * sum(bag.values()) * n_docs // n_terms, 0
            for t in set(terms(text)) & set(bag):
                df = sum(t in b for b in bags.values())
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m))
            if score > 0:
                scores.append((-score, doc_id))
        expected += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:10], 1)]
    found = lexical_search.search_items(table(spark, rows), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_search_without_documents_items_or_ids(spark, rows):
    items = spark.createDataFrame([(1, "an")], "item_id long, text string")
    assert lexical_search.search_items(table(spark, []), items).count() == 0
    assert lexical_search.search_items(table(spark, rows), items.limit(0)).count() == 0
    nameless = table(spark, [(None, "an an"), (5, "an"), (6, "other"), (6, "an")])
    assert {r.doc_id for r in lexical_search.search_items(nameless, items).collect()} == {5, 6}


def test_search_in_several_blocks(spark, rows, monkeypatch):
    items = spark.createDataFrame([(i, t) for i, t in enumerate(["an", "en cn", "ür", "a9"])], "item_id long, text string")
    at_once = sorted(map(tuple, lexical_search.search_items(table(spark, rows), items).collect()))
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", 3)
    assert sorted(map(tuple, lexical_search.search_items(table(spark, rows), items).collect())) == at_once


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    size = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + size]), 42) for i in range(len(words) - size + 1)] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components_of(prints):
    """Smallest id reachable over pairs that differ in at most three bits, by comparing all pairs."""
    component = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if component[b] < component[a] and (prints[a] ^ prints[b]).bit_count() <= 3:
                    component[a], changed = component[b], True
    return component


@pytest.mark.parametrize("crowded", [simhash_join.CROWDED, 3])
def test_fingerprint_links_equal_those_of_all_pairs(spark, rows, crowded):
    prints = {i: plain_simhash(t) for i, t in rows}
    component = components_of(prints)
    found = simhash_join.link_near_prints(table(spark, rows), crowded=crowded).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {i: (f"{p:016x}", component[i]) for i, p in prints.items()}
    assert len(found) == len(rows) and len(set(component.values())) < len(set(prints.values()))


@pytest.mark.parametrize("crowded", [simhash_join.CROWDED, 2])
def test_every_split_of_three_bits_is_found(spark, crowded):
    rng = random.Random(1)
    prints = {}
    for group in range(60):
        start = rng.getrandbits(64)
        for _ in range(4):
            prints[len(prints)] = start
            for bit in rng.sample(range(64), rng.choice([1, 2, 3, 3, 4])):
                start ^= 1 << bit
    signed = [(int(np.uint64(p).astype(np.int64)),) for p in set(prints.values())]
    links = simhash_join.near_prints(spark.createDataFrame(signed, "print long"), crowded).collect()
    component = {p: p for p, in signed}
    for _ in range(6):
        for a, b in links:
            assert (a ^ b).__and__(2**64 - 1).bit_count() <= 3
            component[a] = component[b] = min(component[a], component[b])
    groups = Counter(components_of({p & (2**64 - 1): p & (2**64 - 1) for p, in signed}).values())
    assert sorted(Counter(component.values()).values()) == sorted(groups.values())


def test_fingerprint_links_of_odd_ids(spark):
    assert simhash_join.link_near_prints(table(spark, [])).count() == 0
    found = simhash_join.link_near_prints(table(spark, [(None, "a b c"), (4, "a b c"), (4, "x y z"), (2, "x y z"), (None, "q r s")])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 2), (2, 2), (4, 2), (4, 2)]


def plain_runs(words):
    """All maximal runs of at least six words and four periods, by trying every period."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i < len(words) - q:
            j = i
            while j < len(words) - q and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q - i), q)
            i = max(j, i + 1)
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_those_of_every_period(spark, monkeypatch):
    rng = random.Random(6)
    texts = [None, "", "\n ", "one two", "a " * 5, "a " * 6, "b a " * 4000, "é ü " * 3 + "é"]
    for _ in range(300):
        words = []
        for _ in range(rng.randrange(1, 7)):
            words += ([rng.choice("abcdé"[: rng.randrange(1, 6)]) for _ in range(rng.randrange(1, 8))] * rng.randrange(1, 9))[: rng.randrange(1, 50)]
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    found = {r.doc_id: r for r in periodic_runs.find_runs(table(spark, list(enumerate(texts)))).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = plain_runs(words) if i != 6 else [(0, 8000, 2)]
        assert [tuple(r) for r in found[i].runs] == runs
        dropped = {at for s, n, q in runs for at in range(s + q, s + n)}
        assert found[i].collapsed == " ".join(w for at, w in enumerate(words) if at not in dropped)
    assert periodic_runs.find_runs(table(spark, [])).count() == 0
    assert periodic_runs.find_runs(table(spark, [(None, "a"), (None, "a")])).where(F.size("runs") == 0).count() == 2


def test_phrases_equal_those_of_a_plain_substring_search():
    samples = {"one": "the cat sat on the mat, then ran. été 語", "two": "der kater sass auf der matte und rannte"}
    model = language_id.build_model(samples)
    texts = ["The cat ran", "Der Kater auf dem Mat", "語 été zzz", "q", "a, b... c"]
    expected = []
    for text in texts:
        row = []
        for name in model.languages:
            sample, phrase, phrases = bytes(language_id.letter_bytes(samples[name])), b"", 1
            for one in bytes(language_id.letter_bytes(text)):
                phrase += bytes([one])
                if phrase not in sample:
                    # a byte that the sample lacks leaves the new phrase empty
                    phrases, phrase = phrases + 1, phrase[-1:] if phrase[-1:] in sample else b""
            row.append(phrases)
        expected.append(row)
    assert model.phrases([model.alphabet[language_id.letter_bytes(t)] for t in texts]).tolist() == expected


def test_languages_that_share_thousands_of_letters_are_told_apart(spark):
    rng = random.Random(9)
    letters = [chr(0x4E00 + i) for i in range(3000)]
    words = {lang: ["".join(rng.choices(letters, k=rng.randrange(1, 4))) for _ in range(1500)] for lang in ("aa", "bb")}
    rows = [(i, " ".join(rng.choices(words[lang], k=80)), lang) for i in range(240) for lang in [("aa", "bb")[i % 2]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language_id.identify_languages(docs, docs.where("doc_id < 200")).where("doc_id >= 200").collect()
    assert all(r.lang_pred == ("aa", "bb")[r.doc_id % 2] for r in found)
