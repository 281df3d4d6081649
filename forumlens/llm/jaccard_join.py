"""Exact set-similarity join on word shingles by a partitioned universe.

Two sets of known sizes that are similar enough differ in few elements.  Hashing
splits the universe of shingles into more segments than that, so similar sets
agree in whole segments, or in all but one element of some.  Sets are indexed by
their share of each segment, and wherever that is cheaper by the share less each
one element.  Sets that must agree in several segments leave out their most frequent
ones.  Every candidate pair is then verified on its whole sets.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlens.llm.components import connected_components
from forumlens.llm.tables import ScratchTables, stored

#: Ratio of the largest to the smallest set size of a band.
BAND = 1.4
#: In the cost of an allocation: candidates that a shared empty segment would bring, and how much each further element divides them.
CANDIDATE_COST, ELEMENT_SELECTIVITY = 50.0, 4.0

#: Keys that a document shares with a hub to be compared with it at once.
LIKELY_KEYS = 3

_MIX = np.uint64(0x9E3779B97F4A7C15)
_OTHER = np.uint64(0xC2B2AE3D27D4EB4F)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * _MIX
    h = (h ^ (h >> np.uint64(29))) * _OTHER
    return h ^ (h >> np.uint64(32))


def shingle_set(text: str | None, words_each: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a whole text.

    Words are separated by ASCII white space and compared with A-Z in lower case.  A
    text with fewer words is one shingle; one without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    size = min(words_each, len(words))
    found = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        found = _mixed(found + hashes[i : i + len(found)])
    return np.unique(found)


@functools.cache
def band_of(size: int) -> tuple[int, int, int]:
    """Smallest and largest set size of the band that holds ``size``, and the band's number."""
    low, number = 1, 0
    while (high := max(low, int(low * BAND))) < size:
        low, number = high + 1, number + 1
    return low, high, number


@functools.cache
def allocation(largest: int, percent: int) -> tuple[int, int]:
    """Numbers of exact and of one-deletion segments for pairs whose smaller set has up to ``largest`` elements.

    Sets of sizes a and b that share ``percent`` of their union differ in at most
    (100 - percent) / (100 + percent) * (a + b) elements.  An exact segment rules out
    one difference and a one-deletion segment two.  With one segment to spare, similar
    sets agree in at least two.  (0, 0): only equal sets are similar.
    """
    differences = (100 - percent) * (largest + 100 * largest // percent) // (100 + percent)
    if not differences:
        return 0, 0

    def cost(deletions: int) -> float:
        segments = max(differences + 2 - 2 * deletions, 0) + deletions
        elements = largest / segments
        return segments + deletions * elements + segments * CANDIDATE_COST * ELEMENT_SELECTIVITY**-elements

    deletions = min(range(0, differences // 2 + 2, max(1, differences // 16)), key=cost)
    return max(differences + 2 - 2 * deletions, 0), deletions


def signatures(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Index keys of a set, in its own band and in each lower one that may hold a similar smaller set.

    The last two bits of a key tell a set's bands apart.  Beside each key stands how
    many of its band's keys the set can do without: one less than it shares with any
    similar set.
    """
    size, keys, spares = len(shingles), [], []
    low, high, number = band_of(size)
    while True:
        exact, deletions = allocation(high, percent)
        if segments := exact + deletions:
            universe = np.uint64(high)
            segment = ((_mixed(shingles + universe) >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)
            order = np.argsort(segment, kind="stable")
            segment, values = segment[order], _mixed(shingles ^ _OTHER)[order]
            filled, starts = np.unique(segment, return_index=True)
            sums = np.zeros(segments, dtype=np.uint64)
            sums[filled] = np.add.reduceat(values, starts)
            names = _mixed(np.arange(segments, dtype=np.uint64) + (universe << np.uint64(32)))
            # two equal segments are certain, so an empty one is needed only beside another
            used = np.arange(segments) if segments - len(filled) > 1 or deletions else filled
            found = _mixed(sums[used] + names[used])
            spare = 0
            if deletions:
                part = segment >= exact
                found = np.concatenate((found, _mixed(sums[segment[part]] - values[part] + names[segment[part]])))
            else:
                partner = 100 * size // percent if size <= high else high
                spare = segments - (100 - percent) * (size + partner) // (100 + percent) - 2
            found = np.unique((found & ~np.uint64(3)) | np.uint64(number % 4))
            keys.append(found)
            spares.append(np.full(len(found), max(spare, 0), dtype=np.int32))
        if low == 1:
            break
        low, high, number = band_of(low - 1)
        if size * percent > 100 * high:
            break
    if not keys:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int32)
    return np.concatenate(keys), np.concatenate(spares)


def describe_sets(documents: DataFrame, words_each: int, percent: int) -> DataFrame:
    """``doc_id, size, set_id, keys, spares``: the index keys come with the first of each task's equal sets."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            sizes, set_ids, keys, spares = [], [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py(), words_each)
                set_id = int(_mixed(np.add.reduce(_mixed(shingles), keepdims=True) + np.uint64(len(shingles)))[0].astype(np.int64))
                sizes.append(len(shingles))
                set_ids.append(set_id)
                found, spare = (None, None) if set_id in seen else signatures(shingles, percent)
                keys.append(None if found is None else found.view(np.int64))
                spares.append(spare)
                seen.add(set_id)
            arrays = [pa.array(keys, pa.list_(pa.int64())), pa.array(spares, pa.list_(pa.int32()))]
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(set_ids, pa.int64()), *arrays]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "size", "set_id", "keys", "spares"])

    schema = "doc_id long, size long, set_id long, keys array<long>, spares array<int>"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(describe, schema)


def shared_keys(sets: DataFrame) -> DataFrame:
    """``set_id, key, n``: keys of ``n`` >= 2 sets, less each set's most frequent ones that it can do without.

    All sets drop keys in one order, so two sets that share more keys than either
    drops still share one.
    """
    # both uses of the index read the same shuffled rows
    index = sets.select("set_id", F.inline(F.arrays_zip(F.col("keys").alias("key"), F.col("spares").alias("spare")))).repartition("key")
    often = index.groupBy("key").agg(F.count("spare").alias("n"), F.min("set_id").alias("a"), F.max("set_id").alias("b")).where("a <> b")
    index = index.join(often.select("key", "n").hint("shuffle_hash"), "key").distinct()
    place = F.row_number().over(Window.partitionBy("set_id", F.col("key").bitwiseAND(3)).orderBy(F.desc("n"), "key"))
    return index.withColumn("place", place).where("place > spare").select("set_id", "key", "n")


def rare_elements(texts: DataFrame, words_each: int, percent: int, scratch: ScratchTables) -> DataFrame:
    """``id, element, place``: each document's rarest shingles by rarity, one more than it can lack in a similar document."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            elements = [shingle_set(text.as_py(), words_each).view(np.int64) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(elements, pa.list_(pa.int64()))], names=["id", "elements"])

    spelled = texts.select("doc_id", "text").mapInArrow(spell, "id long, elements array<long>")
    spelled = scratch.stored(spelled, "join-elements").select("id", F.size("elements").alias("size"), F.explode("elements").alias("element"))
    often = spelled.groupBy("element").agg(F.count("*").alias("n")).where("n > 1")
    # an element of one document finds nothing, but takes one of the rarest places
    shared = spelled.join(often, "element")
    alone = F.col("size") - F.count("*").over(Window.partitionBy("id"))
    place = alone + F.row_number().over(Window.partitionBy("id").orderBy("n", "element"))
    can_lack = F.col("size") - F.ceil(F.col("size") * percent / 100)
    return shared.withColumn("place", place).where(F.col("place") <= can_lack + 1).select("id", "element", "place")


def verified(pairs: DataFrame, texts: DataFrame, words_each: int, percent: int) -> DataFrame:
    """The pairs ``high, low`` of documents whose whole shingle sets are similar enough."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_text, last = None, None
        for batch in batches:
            similar = []
            for text, other in zip(batch.column(2), batch.column(3), strict=True):
                if last is None or other.as_py() != last_text:
                    last_text = other.as_py()
                    last = shingle_set(last_text, words_each)
                one = shingle_set(text.as_py(), words_each)
                shared = len(np.intersect1d(one, last, assume_unique=True))
                similar.append(100 * shared >= percent * (len(one) + len(last) - shared))
            yield batch.select([0, 1]).filter(pa.array(similar, pa.bool_()))

    high = texts.select(F.col("doc_id").alias("high"), F.col("text").alias("high_text"))
    low = texts.select(F.col("doc_id").alias("low"), F.col("text").alias("low_text"))
    both = pairs.join(high, "high").join(low, "low").select("high", "low", "high_text", "low_text")
    return both.mapInArrow(verify, "high long, low long")


def ordered_pairs(pairs: DataFrame, percent: int) -> DataFrame:
    """``high, low`` of the pairs ``id, size, other, other_size`` whose sizes allow similarity, and how ``often`` each occurs."""
    small, large = F.least("size", "other_size"), F.greatest("size", "other_size")
    fitting = pairs.where((100 * small >= percent * large) & (F.col("id") != F.col("other")))
    return fitting.groupBy(F.greatest("id", "other").alias("high"), F.least("id", "other").alias("low")).agg(F.count("*").alias("often"))


def with_component(rows: DataFrame, links: DataFrame) -> DataFrame:
    """Add the ``component`` of each ``id``; an unlinked one is its own."""
    named = connected_components(links).withColumnRenamed("node", "id")
    return rows.join(named, "id", "left").withColumn("component", F.coalesce("component", "id"))


def all_links(documents: DataFrame, index: DataFrame, words_each: int, percent: int, scratch: ScratchTables) -> DataFrame:
    """``high, low``: verified links that join all similar sets of the ``index`` of shared keys."""
    members = index.groupBy("id", "size").agg(F.sum("n").alias("rank"))
    wanted = members.select(F.col("id").alias("doc_id"))
    texts = scratch.stored(documents.select("doc_id", "text").join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "join-texts")

    hubs = index.join(members, ["id", "size"]).groupBy("key").agg(F.max(F.struct("rank", "id", "size")).alias("hub"))
    starred = index.join(hubs, "key").select("id", "size", F.col("hub.id").alias("other"), F.col("hub.size").alias("other_size"))
    starred = scratch.stored(ordered_pairs(starred, percent).where(F.col("often") >= LIKELY_KEYS), "join-starred")
    links = scratch.stored(verified(starred, texts, words_each, percent), "join-links")

    placed = scratch.stored(with_component(index.select("key", "id", "size"), links), "join-placed")
    split = placed.groupBy("key").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a <> b")
    apart = scratch.stored(placed.join(split, "key").select("id", "size", "component").distinct(), "join-apart")
    with ScratchTables() as spelled:
        rare = rare_elements(texts.join(apart.select(F.col("id").alias("doc_id")), "doc_id", "left_semi"), words_each, percent, spelled)
        rare = scratch.stored(rare.join(apart, "id"), "join-rare")
    other = rare.select("element", *[F.col(c).alias(f"other_{c}") for c in ("id", "size", "component", "place")])
    # what follows a similar pair's first common shingle must suffice for the rest of its overlap
    overlap = 1 + F.least(F.col("size") - F.col("place"), F.col("other_size") - F.col("other_place"))
    enough = overlap * (100 + percent) >= percent * (F.col("size") + F.col("other_size"))
    meeting = rare.join(other, "element").where((F.col("id") > F.col("other_id")) & (F.col("component") != F.col("other_component")) & enough)
    crossing = ordered_pairs(meeting.withColumnRenamed("other_id", "other"), percent)
    more = verified(crossing.join(starred, ["high", "low"], "left_anti"), texts, words_each, percent)
    return scratch.stored(links.unionByName(more), "join-links")


def link_similar(documents: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose shingle sets share at least ``percent`` of their union.

    Returns one row per document: ``doc_id, n_shingles, component_id``, the smallest
    ``doc_id`` that links reach from it.  No pair is missed and none is linked by
    chance, but for collisions of 64-bit hashes.

    Documents with equal sets are joined first and stand for one.  Within an index
    key, all are held against the document that shares the most, the original of
    many near copies, and compared if they meet it under several keys.  Where this leaves several components under one key, their
    documents are also told apart by their rarest shingles, one of which similar sets
    must share; so a large group of near copies costs about one comparison each.

    NULL and empty texts have no shingle and link with nothing, also not with each
    other.  Repeated ``doc_id`` must carry equal texts.  An empty table gives an empty
    result.
    """
    with ScratchTables() as scratch:
        with ScratchTables() as keyed:
            described = keyed.stored(describe_sets(documents, words_each, percent), "join-keys")
            sets = scratch.stored(described.select("doc_id", "size", "set_id"), "join-sets")
            groups = scratch.stored(sets.where("size > 0").groupBy("set_id", "size").agg(F.min("doc_id").alias("id")), "join-groups")
            index = scratch.stored(shared_keys(described).join(groups, "set_id").select("key", "id", "size", "n"), "join-index")
        named = with_component(groups, all_links(documents, index, words_each, percent, scratch))
        linked = sets.join(named.select("set_id", "size", "component"), ["set_id", "size"], "left")
        return stored(
            linked.select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")), "join-components"
        )
