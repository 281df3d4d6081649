"""Approximate and sketch-based n-gram statistics over the whole corpus.

* Distinct n-grams: HyperLogLog++ (``approx_count_distinct``).
* Frequent n-grams (at least a share ``phi`` of all occurrences): two passes.
  Pass one counts terms inside each Arrow batch (pandas) and keeps the ones
  frequent within the batch; a term frequent overall is frequent in at least
  one batch, so no heavy hitter is missed, each batch contributes at most
  ``1 / phi`` candidates and memory stays bounded by one batch; the same pass
  counts all occurrences.  Pass two counts the distinct candidates exactly
  with a broadcast semi-join, so only they are shuffled.
* Vocabulary by document frequency: document counts folded by a partial
  aggregate, thresholded at ``min_df``.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.operators import joins
from forumlens.operators.vocabulary import document_frequency
from forumlens.session import cut_lineage

PHI = 0.001
# More candidates than this are counted by a plain aggregate instead of a broadcast semi-join.
CANDIDATE_LIMIT = 2_000_000


def approx_distinct_terms(df: DataFrame, grams_col: str = "grams", rsd: float = 0.005) -> DataFrame:
    """One row ``distinct_terms``: HyperLogLog++ estimate of the number of distinct n-grams."""
    e = df.select(F.explode_outer(F.col(grams_col)).alias("term")).where(F.col("term").isNotNull())
    return e.agg(F.approx_count_distinct("term", rsd).cast("double").alias("distinct_terms"))


def _batch_candidates(phi: float):
    def run(batches):
        for pdf in batches:
            terms = pdf["grams"].explode().dropna()
            if terms.empty:
                continue
            counts = terms.value_counts()
            keep = counts[counts >= phi * len(terms)]
            out = pd.DataFrame({"term": keep.index.astype(str), "n": pd.Series([None] * len(keep), dtype="Int64")})
            total = pd.DataFrame({"term": [None], "n": pd.Series([len(terms)], dtype="Int64")})
            yield pd.concat([out, total], ignore_index=True)

    return run


def frequent_terms(df: DataFrame, grams_col: str = "grams", phi: float = PHI) -> DataFrame:
    """``term, count_est``: every n-gram making up at least ``phi`` of all occurrences, counted exactly.

    The pandas pass emits each batch's candidates plus one row with the batch's
    occurrence count; it is checkpointed once, so the total, the candidate
    size check and the semi-join all read the same result.
    """
    g = df.select(F.col(grams_col).alias("grams"))
    first = cut_lineage(g.mapInPandas(_batch_candidates(phi), "term string, n long"))
    total = first.where(F.col("term").isNull()).agg(F.sum("n").alias("n")).first()["n"] or 0
    candidates = first.where(F.col("term").isNotNull()).select("term").distinct()
    exploded = g.select(F.explode_outer("grams").alias("term")).where(F.col("term").isNotNull())
    if candidates.limit(CANDIDATE_LIMIT + 1).count() <= CANDIDATE_LIMIT:
        right = F.broadcast(candidates) if joins.fits_broadcast(candidates) else candidates
        exploded = exploded.join(right, "term", "left_semi")
    counts = exploded.groupBy("term").agg(F.count(F.lit(1)).alias("c"))
    return counts.where(F.col("c") >= F.lit(phi * total)).select("term", F.col("c").cast("double").alias("count_est"))


def vocabulary_estimate(df: DataFrame, min_df: int = 10, grams_col: str = "grams") -> DataFrame:
    """``term, doc_count_est`` for n-grams in at least ``min_df`` rows."""
    d = document_frequency(df, grams_col)
    return d.where(F.col("doc_count") >= F.lit(min_df)).select("term", F.col("doc_count").cast("double").alias("doc_count_est"))
