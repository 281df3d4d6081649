"""Ranked lexical search of many items in all documents, by classes of documents that no item can tell apart.

A document counts only by how often it holds the terms that occur in any item, and by
its length.  Documents that agree in both form a class, which is scored once; for the
best classes of an item the members are listed by ascending ``doc_id``.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlens.llm.tables import stored

#: Items that are scored together; with their terms they set the size of the score matrix that tasks hold.
ITEMS_AT_ONCE = 250
#: Classes that are scored by one matrix product.
CLASSES_AT_ONCE = 256

#: Terms are runs of ASCII letters, digits and all characters beyond ASCII; A-Z count as a-z.
_TO_TERMS = bytes(b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalnum() else 0x20 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a whole text in order, as UTF-8."""
    return [t for t in (text or "").encode().translate(_TO_TERMS).split(b" ") if t]


def describe_documents(documents: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, bag``: the number of all terms, and the numbers and frequencies of those in ``number``, packed in order."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, bags = [], []
            for text in batch.column(1):
                terms = terms_of(text.as_py())
                counted = Counter(map(number.get, terms))
                counted.pop(None, None)
                sizes.append(len(terms))
                bags.append(np.array(sorted(counted.items()), dtype=np.int32).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(bags, pa.binary())], names=["doc_id", "n", "bag"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(describe, "doc_id long, n long, bag binary")


def document_frequencies(bags: DataFrame, size: int) -> np.ndarray:
    """In how many documents each of ``size`` terms occurs; every task sends one sum per term that it met."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(size, dtype=np.int64)
        for batch in batches:
            for bag in batch.column(0):
                found[np.frombuffer(bag.as_py(), dtype=np.int32)[::2]] += 1
        met = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(found[met])], names=["term", "n"])

    frequencies = np.zeros(size, dtype=np.int64)
    for row in bags.select("bag").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        frequencies[row["term"]] = row["n"]
    return frequencies


def best_of(item: np.ndarray, score: np.ndarray, first_id: np.ndarray, top: int) -> np.ndarray:
    """Indexes of the ``top`` entries of every item, greatest score first, then smallest id."""
    order = np.lexsort((first_id, -score, item))
    ordered = item[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < top]


def best_classes(classes: DataFrame, weights: np.ndarray, top: int) -> DataFrame:
    """``item, score, first_id, m, bag``: the ``top`` classes of every item, a column of ``weights``.

    Scores are whole numbers below 2**53, so their sums in doubles are exact.
    """
    size, items = weights.shape

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.empty(0, dtype=np.int64)] * 4 + [np.empty(0, dtype=object)]
        enough = np.ones(items)
        for batch in batches:
            ids, lengths = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            bags = np.array(batch.column(2).to_pylist(), dtype=object)
            for start in range(0, len(ids), CLASSES_AT_ONCE):
                part = slice(start, start + CLASSES_AT_ONCE)
                parts = np.zeros((len(ids[part]), size))
                for row, (m, bag) in enumerate(zip(lengths[part], bags[part], strict=True)):
                    term, tf = np.frombuffer(bag, dtype=np.int32).reshape(-1, 2).T.astype(np.int64)
                    parts[row, term] = 1_000_000_000 * tf // (1000 * tf + 8 * m)
                scores = parts @ weights
                row, item = np.nonzero(scores >= enough)
                found = [item, scores[row, item].astype(np.int64), ids[part][row], lengths[part][row], bags[part][row]]
                kept = [np.concatenate(pair) for pair in zip(kept, found, strict=True)]
                best = best_of(*kept[:3], top)
                kept = [column[best] for column in kept]
                full = np.bincount(kept[0], minlength=items) == top
                lowest = np.full(items, np.inf)
                np.minimum.at(lowest, kept[0], kept[1])
                enough = np.where(full, lowest, 1)
        types = [pa.int64()] * 4 + [pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(kept, types, strict=True)], names=["item", "score", "first_id", "m", "bag"])

    found = classes.select("first_id", "m", "bag").mapInArrow(score, "item long, score long, first_id long, m long, bag binary")
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "first_id"))
    return found.withColumn("place", place).where(F.col("place") <= top).drop("place")


def _search(documents: DataFrame, items: list[tuple[int, set[bytes]]], top: int) -> DataFrame:
    spark = documents.sparkSession
    number = {term: i for i, term in enumerate(sorted(set().union(*(terms for _, terms in items))))}
    described = stored(describe_documents(documents, number), "search-bags")
    n_docs, n_terms = described.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequencies = document_frequencies(described, len(number))
    weights = np.zeros((len(number), len(items)))
    for column, (_, terms) in enumerate(items):
        for term in terms:
            df = int(frequencies[number[term]])
            weights[number[term], column] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))

    matching = described.where("doc_id IS NOT NULL AND length(bag) > 0").withColumn("m", F.expr(f"10 + (90 * n * {n_docs}L) div {max(n_terms, 1)}L"))
    classes = matching.groupBy("m", "bag").agg(F.min("doc_id").alias("first_id"))
    best = stored(best_classes(classes, weights, top), "search-classes")
    # at most ``top`` classes for each item, and of each class no more members can be needed
    chosen = F.broadcast(best.select("m", "bag").distinct())
    place = F.row_number().over(Window.partitionBy("m", "bag").orderBy("doc_id"))
    members = matching.join(chosen, ["m", "bag"]).select("doc_id", "m", "bag").withColumn("place", place).where(F.col("place") <= top)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    ranked = best.join(members, ["m", "bag"]).select("item", "doc_id", "score", rank.alias("rank")).where(F.col("rank") <= top)
    names = F.broadcast(spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(items)], "item long, item_id long"))
    return ranked.join(names, "item").select("item_id", "rank", "doc_id", "score")


def search_items(documents: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents for each item by term weight, frequency and length: ``item_id, rank, doc_id, score``.

    A term that ``df`` of ``N`` documents hold weighs floor(1000 ln((2N+2) / (2df+1))).  Each
    occurrence adds less than the one before, and less in longer documents.  Only scores above
    0 count; equal ones go by ascending ``doc_id``.

    Items are queries, few beside the documents: they are held by the driver and searched in
    blocks, each of which reads the documents once.  Whole texts count, however long.  NULL and
    empty texts have no term: such documents are never found and such items find nothing.
    Documents without a ``doc_id`` count in the statistics but are not listed; rows that repeat
    one, or an ``item_id``, are each ranked on their own.  Empty tables give an empty result.
    """
    queries = [(row["item_id"], set(terms_of(row["text"]))) for row in items.select("item_id", "text").orderBy("item_id").collect()]
    queries = [query for query in queries if query[1]]
    found = documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for start in range(0, len(queries), ITEMS_AT_ONCE):
        block = _search(documents, queries[start : start + ITEMS_AT_ONCE], top)
        found = block if not start else found.unionByName(block)
    return found
