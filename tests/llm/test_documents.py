"""The document operators against brute force, on small rows made up for the test."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from forumlens.llm import exact_dedup, fingerprints, jaccard_join, language_id, line_dedup, mixing, packing, quality, repeated_passages, sharding

SCHEMA = "doc_id long, text string, lang string, source string, size string, key string"


def table(spark, workdir, rows):
    """Documents as a Parquet table, with two columns whose names operators use themselves."""
    path = os.path.join(workdir, "documents")
    spark.createDataFrame([(i, t, "en", s, "big", "k") for i, t, s in rows], SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(300)]
    base = [" ".join(rng.choices(words, k=rng.randrange(12, 120))) for _ in range(25)]
    found = []
    for i in range(160):
        text = rng.choice(base).split()
        for _ in range(rng.choice([0, 0, 1, 2, 6])):
            text[rng.randrange(len(text))] = rng.choice(words)
        found.append((i, " ".join(text), rng.choice(["a", "b", "c", None])))
    odd = [None, "", " \n ", "one", "ONE", "one two", "é" * 30_000, "x " * 9000, base[0].upper(), "0" * 49, "0" * 50]
    return found + [(1000 + i, t, None) for i, t in enumerate(odd)]


@pytest.fixture()
def documents(spark, workdir, rows):
    return table(spark, workdir, rows)


@pytest.fixture()
def empty(spark, workdir):
    return table(spark, workdir, [])


def lowered(text):
    return (text or "").encode().lower()


def shingles(text, k):
    words = lowered(text).split()
    return {tuple(words)} if 0 < len(words) < k else {tuple(words[i : i + k]) for i in range(len(words) - k + 1)}


@pytest.mark.parametrize(("words_each", "percent"), [(3, 90), (5, 80), (2, 50)])
def test_similar_documents_are_exactly_those_of_all_pairs(documents, rows, words_each, percent):
    sets = {i: shingles(t, words_each) for i, t, _ in rows}
    component = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(component[a], component[b])
            changed |= component[a] != component[b]
            component[a] = component[b] = low
    found = jaccard_join.link_similar(documents, words_each, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), component[i]) for i, s in sets.items()}


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda c: F.substring(exact_dedup.sha256(c), 1, 1)])
def test_exact_copies_even_when_digests_collide(documents, rows, digest):
    groups = {}
    for i, text, _ in rows:
        groups.setdefault(lowered(text), []).append(i)
    expected = {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    found = exact_dedup.find_exact_copies(documents, digest).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == expected and len(found) == len(rows)


def test_dropping_exact_copies_keeps_all_columns(documents, rows):
    kept = exact_dedup.drop_exact_copies(documents)
    assert kept.columns == documents.columns and kept.count() == len({lowered(t) for _, t, _ in rows})


def test_repeated_passages_byte_by_byte(documents, rows):
    first = {}
    for i, text, _ in sorted(rows, key=lambda r: r[0]):
        raw = (text or "").encode()
        for k in range(len(raw) - 49):
            first.setdefault(raw[k : k + 50], i)
    for row in repeated_passages.remove_repeats(documents).collect():
        raw = (dict((i, t) for i, t, _ in rows)[row.doc_id] or "").encode()
        gone = np.zeros(len(raw), dtype=bool)
        for k in range(len(raw) - 49):
            if first[raw[k : k + 50]] < row.doc_id:
                gone[k : k + 50] = True
        assert bytes(row.kept) == bytes(b for b, g in zip(raw, gone, strict=True) if not g)
        assert sum(row.ends) - sum(row.starts) == gone.sum()


def test_pieces_join_to_the_tokens_of_each_document(documents, rows):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pieces, sequences = {}, {}
    for r in packing.pack_documents(documents, folder, window=64).collect():
        pieces.setdefault(r.doc_id, []).append((r.start, bytes(r.ids)))
        sequences.setdefault(r.sequence_id, []).append((r.offset, len(r.ids) // 4))
    for i, text, _ in rows:
        ids = np.frombuffer(b"".join(raw for _, raw in sorted(pieces[i])), dtype="<u4").tolist()
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 0]
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 64


@pytest.mark.parametrize("text", ["<|endoftext|> a", "a b  c\x1c\x85d", "it's 12x3  \n\n  !?", "日本語 \U0001f600\U0001f600"])
def test_tokens_equal_the_reference_tokenizer(text):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    assert packing.encode(packing.load_encoder(folder)[0], text) == plain.encode(text, add_special_tokens=False).ids


def test_best_cuts_equal_exhaustive_search():
    rng = random.Random(1)
    for _ in range(50):
        places = sorted({0, *rng.sample(range(1, 40), 12), 40})
        window, costs = max(np.diff(places).max(), 11), [0, *[rng.randrange(9) for _ in places[1:]]]
        best = [0] + [None] * (len(places) - 1)
        for j in range(1, len(places)):
            best[j] = min(best[i] + window - places[j] + places[i] + costs[j] for i in range(j) if places[j] - places[i] <= window)
        cuts = packing.best_cuts(places, costs, window)
        assert sum(window - b + a + costs[places.index(b)] for a, b in zip(cuts, cuts[1:])) == best[-1]


def test_shards_are_even_gapless_and_keep_groups_together(documents, rows):
    sized = documents.select("doc_id", F.md5("text").alias("together"), F.lit(7).alias("size"))
    found = sharding.balanced_shards(sized, 4).collect()
    shards = {s: sorted(r.slot for r in found if r.shard == s) for s in {r.shard for r in found}}
    assert len(found) == len(rows) and all(slots == list(range(len(slots))) for slots in shards.values())
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 3
    assert len({(r.together, r.shard) for r in found}) == len({r.together for r in found})


def test_small_groups_fill_any_number_of_shards(spark, monkeypatch):
    monkeypatch.setattr(sharding, "HEAVY_PARTS", 1)
    sized = spark.range(20_000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("together"), F.lit(1).alias("size"))
    loads = [r["count"] for r in sharding.balanced_shards(sized, 5000).groupBy("shard").count().collect()]
    assert len(loads) == 5000 and max(loads) <= 5


def test_mix_meets_targets_and_agrees_on_reruns(spark):
    docs = spark.createDataFrame([(i, "a" if i % 3 else None, i % 7) for i in range(3000)], "doc_id long, source string, size long")
    weights = spark.createDataFrame([("a", 1.0), (None, 1.0)], "source string, weight double")
    found, again = (sorted(mixing.mix_sources(docs, weights).collect()) for _ in range(2))
    assert found == again and len(found) == 3000 and all(0 <= r.copies <= 2 for r in found)
    for size in {r.source_size for r in found}:
        part = [r for r in found if r.source_size == size]
        assert abs(sum(r.size * r.copies for r in part) - part[0].target) <= 7


def test_mix_draws_documents_as_often_as_their_preference_asks(spark):
    liked = {0: 0.5, 1: 1.0, 2: 2.0, 3: 64.0, 4: None}
    rows = [(i, "a", 10, liked[i % 5]) for i in range(10_000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, preference double")
    weights = spark.createDataFrame([("a", 1.0)], "source string, weight double")
    found = mixing.mix_sources(docs, weights, growth=1.1).collect()
    # the fourth class is capped at two copies; the others share 3.5 copies per five documents as 0.5 : 1 : 2 : 1
    intended = {0: 3.5 / 9, 1: 7 / 9, 2: 14 / 9, 3: 2.0, 4: 7 / 9}
    for part, share in intended.items():
        copies = [r.copies for r in found if r.doc_id % 5 == part]
        assert all(r.expected == pytest.approx(share) for r in found if r.doc_id % 5 == part)
        assert abs(sum(copies) / len(copies) - share) < 0.04 and set(copies) <= {int(share), int(share) + 1}
    assert abs(sum(r.size * r.copies for r in found) - 110_000) <= 5

    empty = docs.withColumn("size", F.when(F.col("doc_id") % 2 == 0, 0)).withColumn("source", F.when(F.col("doc_id") > 9, "b"))
    assert {(r.size, r.target, r.copies) for r in mixing.mix_sources(empty, empty.select("source", F.lit(1.0).alias("weight")).distinct()).collect()} == {(0, 0.0, 0)}


def test_boilerplate_lines_by_distinct_sites(spark):
    common, rare = "a line that many sites carry", "a line that one site repeats"
    docs = [(i, f"{common}  \nown text number {i} here\n\n{rare if i % 12 == 0 else 'short'}", f"site{i % 12}", "x") for i in range(48)]
    found = line_dedup.strip_boilerplate(spark.createDataFrame([*docs, (99, None, None, "x"), (98, "", "s", "x")], "doc_id long, text string, site string, line string"))
    for row in found.collect():
        if row.doc_id < 48:
            # "short" stands on eleven sites and goes like any longer line; the blank line on all twelve stays
            last = f"\n{rare}" if row.doc_id % 12 == 0 else ""
            assert row.n_removed == (1 if last else 2) and row.n_lines == 4 and row.text == f"own text number {row.doc_id} here\n{last}"
        else:
            assert row.n_removed == 0 and row.text == (None if row.doc_id == 99 else "")


def test_languages_and_quality_of_held_out_texts(spark):
    rng = random.Random(5)
    words = {"xx": ["bado", "kelu", "mi", "tora"], "yy": ["zinth", "qua", "worg", "pli"]}
    rows = [(i, " ".join(rng.choices(words["xx" if i % 2 else "yy"], k=30)), "xx" if i % 2 else "yy") for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, None, "xx"), (901, "12 !", "yy")], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language_id.identify_languages(docs, docs.where("doc_id < 100")).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows) and found[900].lang_pred == found[901].lang_pred == "und"

    shouted = spark.createDataFrame([(i, t.upper() + " !!" if i % 5 == 0 else t) for i, t, _ in rows], "doc_id long, text string")
    labels = shouted.where("doc_id < 100").selectExpr("doc_id", "int(doc_id % 5 > 0) AS label")
    scores = quality.score_quality(shouted, labels).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 5 > 0) for r in scores)
    assert {r.score for r in quality.score_quality(shouted, labels.limit(0)).collect()} == {0.5}


def test_languages_are_learned_from_beyond_a_shared_header(spark):
    rng = random.Random(6)
    words = {"xx": ["bado", "kelu", "mi", "tora"], "yy": ["zinth", "qua", "worg", "pli"]}
    header = " ".join(rng.choices(words["xx"], k=60))
    rows = [(i, lang, " ".join(rng.choices(words[lang], k=300))) for i in range(120) for lang in ["xx" if i % 2 else "yy"]]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    labelled = docs.where("doc_id < 60").withColumn("text", F.when(F.col("lang") == "yy", F.concat(F.lit(f"{header} "), "text")).otherwise(F.col("text")))
    found = {r.doc_id: r.lang_pred for r in language_id.identify_languages(docs, labelled).collect()}
    assert found == {i: lang for i, lang, _ in rows}


def test_fingerprints_follow_the_text(rows):
    texts = [t for _, t, _ in rows]
    prints = fingerprints.fingerprints_of(texts)
    assert prints == [fingerprints.fingerprints_of([t])[0] for t in texts]
    long = hashlib.sha512(b"a").hexdigest() * 9 + "".join(hashlib.sha512(bytes([i])).hexdigest() for i in range(20))
    whole, part, other = fingerprints.fingerprints_of([long, long[: len(long) * 2 // 3], long[::-1]])
    assert fingerprints.likeness_of(whole, whole) == 1 and fingerprints.likeness_of(whole, part) > 0.5 > fingerprints.likeness_of(whole, other)


def test_pipeline_keeps_rows_with_null_and_repeated_ids(spark, workdir):
    rng = random.Random(8)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(40)) for _ in range(36)]
    ids = [None] * 12 + [7] * 12 + list(range(100, 112))
    copies = [(None, texts[12].upper()), (7, texts[0]), (7, f"{texts[1]} more"), (200, f"{texts[13]} more"), (7, f"{texts[24]} more")]
    rows = [(i, t, "en", "a") for i, t in [*zip(ids, texts, strict=True), *copies]]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(3).write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(100, 112)], "doc_id long, quality int").write.parquet(f"{workdir}/labels.parquet")

    docs, left = spark.read.parquet(f"{workdir}/documents.parquet"), {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, workdir).write.parquet(f"{workdir}/{number}")
        docs = spark.read.parquet(f"{workdir}/{number}")
        left[name] = docs.collect()
    assert [len(left[name]) for name in list(left)[:3]] == [41, 39, 36]
    kept = {(r.doc_id, r.text) for r in left["near-duplicate join"]}
    assert sorted(t.lower().removesuffix(" more") for _, t in kept) == sorted(texts)
    # one source grows by half: every row stays, and half of them come twice
    mixed = [(r.doc_id, r.text) for r in left["source mixing"]]
    assert set(mixed) == kept and len(mixed) == 54 and max(map(mixed.count, kept)) == 2
    assert sum(r.start == 0 for r in left["packing"]) == 54


def test_empty_tables_give_empty_results(empty):
    weights = empty.select("source", F.lit(1.0).alias("weight"))
    sized = empty.select("doc_id", "source", F.lit(1).alias("size"), F.lit("").alias("together"))
    for found in (
        jaccard_join.link_similar(empty), exact_dedup.find_exact_copies(empty), repeated_passages.remove_repeats(empty),
        packing.pack_documents(empty, os.environ["TOKENIZER_DIR"]), sharding.balanced_shards(sized, 4), mixing.mix_sources(sized, weights),
        line_dedup.strip_boilerplate(empty.withColumnRenamed("source", "site")), language_id.identify_languages(empty, empty),
        quality.score_quality(empty, empty.select("doc_id", F.lit(1).alias("label"))),
    ):
        assert found.count() == 0


def test_columns_with_the_names_of_inner_steps_are_kept(spark, workdir):
    rows = [(i, f"word {i % 40} " * 5, "s", "t", 1, i, "p", "c", 9) for i in range(200)]
    named = spark.createDataFrame(rows, "doc_id long, text string, source string, together string, size long, number long, parcel string, cell string, shard int")
    placed = sharding.balanced_shards(named.withColumn("together", F.md5("text")), 4).collect()
    assert len(placed) == 200 and all((r.number, r.parcel, r.cell) == (r.doc_id, "p", "c") and 0 <= r.shard < 4 for r in placed)

    path = os.path.join(workdir, "named")
    named.select("doc_id", "text", "source", F.lit("mine").alias("copies"), F.lit("own").alias("row_id")).write.parquet(path)
    for stage in (corpus_pipeline.mix, corpus_pipeline.drop_near_copies):
        kept = stage(spark, spark.read.parquet(path), workdir)
        assert {(r.copies, r.row_id) for r in kept.collect()} == {("mine", "own")}


def test_packing_keeps_documents_without_an_id_apart(spark):
    rows = spark.createDataFrame([(None, "one"), (-1, "two"), (None, "three")], "doc_id long, text string").coalesce(1)
    assert [r.doc_id for r in packing.pack_documents(rows, os.environ["TOKENIZER_DIR"]).orderBy("offset").collect()] == [None, -1, None]
