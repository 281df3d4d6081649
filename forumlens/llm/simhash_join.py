"""Near copies by SimHash: fingerprints that differ in at most three bits, found by deletion variants.

Three differing bits over two halves of a fingerprint leave one half with at most one.
Each half is indexed once for every bit, with that bit as a wildcard, so two such
fingerprints have at least one key in common; whatever shares a key is verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.llm.components import connected_components
from forumlens.llm.tables import stored

BITS, DIFFERING = 64, 3
#: Fingerprints under one key beyond which the key is refined by variants of the other half as well.
CROWDED = 1 << 14

_SHINGLES_AT_ONCE = 1 << 16


def simhash(text: str | None, words_each: int = 3, seed: int = 42) -> int:
    """64-bit fingerprint of a whole text: a bit is 1 if over half of the shingles' hashes have it.

    Words are separated by ASCII white space and compared with A-Z in lower case.  Repeated
    shingles count again.  A text with fewer words is one shingle; one without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(words_each, len(words))
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], seed) for a, b in spans), dtype="<u8", count=len(words) - size + 1)
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), _SHINGLES_AT_ONCE):
        part = hashes[start : start + _SHINGLES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, words_each: int) -> DataFrame:
    """``doc_id, print``: the fingerprint as a signed 64-bit number."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(text.as_py(), words_each) for text in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "print"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(describe, "doc_id long, print long")


def wildcard_masks(bits: range) -> list[int]:
    """For each of these bits, the bits of its half of them, without itself."""
    half = len(bits) // 2
    masks = []
    for i, bit in enumerate(bits):
        part = bits[:half] if i < half else bits[half:]
        mask = sum(1 << b for b in part if b != bit)
        masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    return masks


def _variants(value: str, masks: Column) -> Column:
    return F.posexplode(F.transform(masks, lambda mask: F.col(value).bitwiseAND(mask)))


def _literal(masks: list[int]) -> Column:
    return F.array(*[F.lit(m).cast("long") for m in masks])


def linked_within(groups: DataFrame) -> DataFrame:
    """``a, b``: links that join, within each group's list ``prints``, all fingerprints that differ little enough.

    The search goes from each fingerprint to all that are not reached yet, so a dense
    group takes few steps, and gives one link less than it has members.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in batch.column(0):
                left = np.sort(group.values.to_numpy())
                found, reached = [], []
                while len(left):
                    if not reached:
                        reached, left = [left[0]], left[1:]
                    one = reached.pop()
                    near = np.bitwise_count((left ^ one).view(np.uint64)) <= DIFFERING
                    if near.any():
                        found.append((np.full(near.sum(), one), left[near]))
                        reached.extend(left[near])
                        left = left[~near]
                if found:
                    ends = [pa.array(np.concatenate(side)) for side in zip(*found, strict=True)]
                    yield pa.RecordBatch.from_arrays(ends, names=["a", "b"])

    return groups.select("prints").mapInArrow(link, "a long, b long")


def near_prints(prints: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """``a, b``: links between the distinct fingerprints ``print`` that differ in at most three bits, enough to join them all.

    The keys are shuffled once; those of a single fingerprint, by far the most, are dropped
    where they arrive.  A crowded key is refined: of the other half, again, one half differs
    in at most one bit.  What then shares a key agrees in 46 bits, so no group can exceed
    2**18 fingerprints.
    """
    keys = prints.select("print", _variants("print", _literal(wildcard_masks(range(BITS)))).alias("place", "key")).repartition("place", "key")
    shared = keys.groupBy("place", "key").agg(F.count("print").alias("n")).where("n > 1")
    members = stored(keys.join(shared.hint("shuffle_hash"), ["place", "key"]), "simhash-members")
    groups = members.where(F.col("n") <= crowded).groupBy("place", "key").agg(F.collect_list("print").alias("prints"))
    low, high = (_literal(wildcard_masks(half)) for half in (range(BITS // 2), range(BITS // 2, BITS)))
    other_half = F.when(F.col("place") < BITS // 2, high).otherwise(low)
    refined = members.where(F.col("n") > crowded).select("place", "key", "print", _variants("print", other_half).alias("place2", "key2"))
    fine = refined.groupBy("place", "key", "place2", "key2").agg(F.collect_list("print").alias("prints")).where("size(prints) > 1")
    return linked_within(groups.select("prints").unionByName(fine.select("prints"))).distinct()


def link_near_prints(documents: DataFrame, words_each: int = 3, crowded: int = CROWDED) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    Documents link when their fingerprints differ in at most three bits; a component is
    named by the smallest ``doc_id`` that links reach.  Equal fingerprints stand for one, so
    any number of copies costs one search.

    NULL and empty texts have the fingerprint 0 and link like any other.  A row without a
    ``doc_id`` takes the component of its fingerprint, and NULL where no other row has one.
    Rows that repeat a ``doc_id`` count as one document, which joins all their links.  An
    empty table gives an empty result.
    """
    rows = stored(fingerprints(documents, words_each), "simhash-prints")
    named = stored(rows.where("doc_id IS NOT NULL").groupBy("print").agg(F.min("doc_id").alias("id")), "simhash-classes")
    links = near_prints(named.select("print"), crowded)
    one, other = (named.select(F.col("print").alias(end), F.col("id").alias(f"{end}_id")) for end in ("a", "b"))
    ends = links.join(one, "a").join(other, "b").where("a_id <> b_id")
    repeated = rows.join(named, "print").where("doc_id <> id").select("doc_id", "id").join(named.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    between = ends.select(F.greatest("a_id", "b_id").alias("high"), F.least("a_id", "b_id").alias("low"))
    between = between.unionByName(repeated.select(F.greatest("doc_id", "id").alias("high"), F.least("doc_id", "id").alias("low"))).distinct()
    joined = connected_components(stored(between, "simhash-links")).withColumnRenamed("node", "id")
    components = named.join(joined, "id", "left").select("print", F.coalesce("component", "id").alias("component_id"))
    return rows.join(components, "print", "left").select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
