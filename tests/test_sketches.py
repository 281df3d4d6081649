import os
from collections import Counter

from forumlens.operators import sketches
from forumlens.plans import reference_sql, sketch_queries

from .oracle import duck


def test_frequent_terms_exact_on_small_rows(spark):
    rows = [(["a"] * 50 + ["b"] * 5 + [f"u{i}" for i in range(10)],), (["a", "c", "c"],), (None,), ([],)] * 3
    df = spark.createDataFrame(rows, "grams array<string>").repartition(3)
    got = {r.term: r.count_est for r in sketches.frequent_terms(df, phi=0.05).collect()}
    counts = Counter(t for (g,) in rows if g for t in g)
    total = sum(counts.values())
    assert got == {t: float(c) for t, c in counts.items() if c >= 0.05 * total}


def test_sketch_queries_within_bounds(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    con = duck(d)
    exact = con.sql(reference_sql.CORPUS_TERM_DOCUMENT_FREQUENCY).fetchall()
    distinct = len(exact)
    est = sketch_queries.approx_vocabulary_size(spark, d).first()["distinct_terms"]
    assert abs(est - distinct) <= 0.02 * distinct
    total = sum(r[2] for r in exact)
    freq = {r.term: r.count_est for r in sketch_queries.approx_frequent_ngrams(spark, d).collect()}
    true_counts = {r[0]: r[2] for r in exact}
    assert all(t in freq for t, c in true_counts.items() if c >= 0.001 * total)
    assert all(true_counts[t] >= 0.0009 * total and abs(freq[t] - true_counts[t]) <= 0.0001 * total for t in freq)
    vocab = {r.term: r.doc_count_est for r in sketch_queries.approx_corpus_vocabulary(spark, d).collect()}
    dfs = {r[0]: r[1] for r in exact}
    assert all(t in vocab for t, c in dfs.items() if c >= 12)
    assert all(dfs[t] >= 8 and abs(v - dfs[t]) <= 0.1 * dfs[t] for t, v in vocab.items())
