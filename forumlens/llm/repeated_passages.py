"""Remove passages that an earlier document already has, by distributed prefix doubling.

Every position of every text is ranked by the bytes that follow it, at growing
prefix lengths.  A rank is a 64-bit hash of the ranks of both halves, and Spark
groups the equal ones.  A position whose rank is unique at one length is unique at
every greater one and drops out.  The shorter prefixes are ranked only at the
positions that each longer one elects by its content: one in about twelve.

Neighbouring positions that elect the same short prefix form a run.  Runs with the
same bytes are compared as a whole: every document but the first loses them.  Single
positions are ranked only in that first document, and only where the same short prefix
also stands in other surroundings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.llm.tables import ScratchTables, stored

#: Prefix length of the first round.  Shorter ones leave more single positions to rank, longer ones more runs.
FIRST = 25

#: Rows gathered from several texts before they leave a Python worker as one batch.
BATCH_ROWS = 1 << 18

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * _MIX
    return h ^ (h >> np.uint64(29))


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Rank of two neighbouring or overlapping prefixes as one."""
    rank = left * _MIX
    rank += right
    rank ^= rank >> np.uint64(32)
    return rank


def prefix_ranks(raw: bytes, lengths: list[int]) -> list[np.ndarray]:
    """For each ascending length, the rank of the prefix at every position that has so many bytes."""
    # eight neighbouring bytes are read as one number, so three doublings cost nothing
    known, found = 8 if lengths[0] >= 8 else 1, []
    count = max(0, len(raw) - known + 1)
    rank = _mixed(np.ndarray(count, dtype=f"<u{known}", buffer=raw, strides=(1,)).astype(np.uint64) + np.uint64(1))
    for length in lengths:
        while known < length:
            # two overlapping prefixes cover any length up to twice the known one
            offset = min(known, length - known)
            if len(rank) <= offset:
                return [*found, *[np.empty(0, dtype=np.uint64)] * (len(lengths) - len(found))]
            rank = _joined(rank[:-offset], rank[offset:])
            known += offset
        found.append(rank)
    return found


def elected(short: np.ndarray, count: int, span: int) -> np.ndarray:
    """The smallest short rank within each of ``count`` windows of ``span`` positions."""
    lowest, width = short, 1
    while 2 * width <= span:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    return np.minimum(lowest[:count], lowest[span - width :][:count])


def runs_of(short: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and sizes of the runs of equal elected ranks; a run over ``longest`` is split."""
    starts = np.flatnonzero(np.r_[True, short[1:] != short[:-1]][: len(short)])
    parts = -(-np.diff(starts, append=len(short)) // longest)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = np.repeat(starts, parts) + nth * longest
    return starts, np.diff(starts, append=len(short))


def in_large_batches(parts: Iterator[list[np.ndarray]], names: list[str]) -> Iterator[pa.RecordBatch]:
    """The columns found in each text, gathered over texts, as a batch costs as much as hundreds of rows."""

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*held, strict=True)], names=names)

    held, rows = [], 0
    for part in parts:
        held.append(part)
        rows += len(part[0])
        if rows >= BATCH_ROWS:
            yield batch()
            held, rows = [], 0
    if held:
        yield batch()


def remove_repeats(documents: DataFrame, length: int = 50) -> DataFrame:
    """Remove each byte covered by a ``length``-byte string that also starts in a document with a smaller ``doc_id``.

    Texts are UTF-8 bytes, and strings never cross documents; they are judged on the
    input, not on what is left.  Returns ``doc_id, n_bytes, starts, ends, kept``: the
    removed runs, and the remaining bytes.

    NULL and short texts lose nothing and are no match for others.  ``doc_id`` must be
    unique.  An empty table gives an empty result.
    """
    first = min(FIRST, length)
    span = length - first + 1

    def elect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(1):
                (short,) = prefix_ranks((text.as_py() or "").encode(), [first])
                count = max(0, len(short) - span + 1)
                chosen = elected(short, count, span) if count else short[:0]
                found.append(np.unique(chosen[runs_of(chosen, span)[0]]).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], names=["doc_id", "ranks"])

    def runs(text: str | None) -> tuple[np.ndarray, ...]:
        """Rank of every full-length prefix; start, size, elected rank and content hash of every run."""
        short, full = prefix_ranks((text or "").encode(), [first, length])
        chosen = elected(short, len(full), span) if len(full) else full
        starts, sizes = runs_of(chosen, span)
        # the first and the last prefix of a run cover all of its bytes
        content = _mixed(_mixed(full[starts] * _MIX + full[starts + sizes - 1]) + sizes.astype(np.uint64))
        return full, starts, sizes, chosen[starts], content

    def texts_with_ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str | None, np.ndarray]]:
        for batch in batches:
            for doc_id, text, ranks in zip(*batch.columns, strict=True):
                yield doc_id.as_py(), text.as_py(), ranks.values.to_numpy().view(np.uint64)

    def described(doc_id: int, text: str | None, repeated_ranks: np.ndarray) -> list[np.ndarray]:
        _, starts, sizes, ranks, content = runs(text)
        at = np.flatnonzero(np.isin(ranks, repeated_ranks))
        columns = [np.full(len(at), doc_id), starts[at].astype(np.int32), sizes[at].astype(np.int32)]
        return columns + [ranks[at].view(np.int64), content[at].view(np.int64)]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (described(*row) for row in texts_with_ranks(batches))
        return in_large_batches(parts, ["doc_id", "start", "size", "rank", "content"])

    def expanded(doc_id: int, text: str | None, unsure: np.ndarray) -> list[np.ndarray]:
        full, _, sizes, _, content = runs(text)
        at = np.flatnonzero(np.repeat(np.isin(content, unsure), sizes))
        return [np.full(len(at), doc_id), at.astype(np.int32), full[at].view(np.int64)]

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return in_large_batches((expanded(*row) for row in texts_with_ranks(batches)), ["doc_id", "start", "rank"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, repeats in zip(batch.column(1), batch.column(2), strict=True):
                raw = np.frombuffer((text.as_py() or "").encode(), dtype=np.uint8)
                change = np.zeros(len(raw) + 1, dtype=np.int64)
                if repeats.is_valid:
                    start, size = (column.to_numpy() for column in repeats.values.flatten())
                    np.add.at(change, start, 1)
                    np.add.at(change, start + size + length - 1, -1)
                gone = np.cumsum(change) > 0
                edges = np.flatnonzero(np.diff(gone, prepend=False))
                rows.append((len(raw), edges[::2], edges[1::2], raw[~gone[:-1]].tobytes()))
            names, types = ["n_bytes", "starts", "ends", "kept"], [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", *names])

    def shared(rows: DataFrame, *key: str) -> DataFrame:
        """The keys that several documents have, each with the first of these documents."""
        found = rows.groupBy(*key).agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        return found.where("first_id < last_id").drop("last_id")

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    with ScratchTables() as scratch:
        with ScratchTables() as early:
            short = early.stored(texts.mapInArrow(elect, "doc_id long, ranks array<long>"), "passages-short")
            short = short.select("doc_id", F.explode("ranks").alias("rank"))
            repeated = early.stored(shared(short, "rank").select("rank"), "passages-ranks")
            by_text = short.join(repeated.hint("shuffle_hash"), "rank").groupBy("doc_id").agg(F.collect_list("rank").alias("ranks"))
            by_text = scratch.stored(by_text, "passages-open")
        found = texts.join(by_text, "doc_id").mapInArrow(describe, "doc_id long, start int, size int, rank long, content long")
        found = scratch.stored(found, "passages-runs")
        contents = scratch.stored(found.groupBy("rank", "content").agg(F.min("doc_id").alias("first_id")), "passages-contents")
        later_runs = found.join(contents, ["rank", "content"]).where("doc_id > first_id").select("doc_id", "start", "size")
        later_runs = stored(later_runs, "passages-later-runs")
        firsts = contents.withColumnRenamed("first_id", "doc_id")
        unsure = firsts.join(shared(firsts, "rank").select("rank"), "rank").groupBy("doc_id").agg(F.collect_list("content").alias("unsure"))
        unsure = stored(unsure, "passages-unsure")

    with ScratchTables() as scratch:
        single = scratch.stored(texts.join(unsure, "doc_id").mapInArrow(expand, "doc_id long, start int, rank long"), "passages-single")
        repeated = scratch.stored(shared(single, "rank"), "passages-single-ranks")
        later_single = single.join(repeated.hint("shuffle_hash"), "rank").where("doc_id > first_id")
        later_single = stored(later_single.select("doc_id", "start", F.lit(1).alias("size")), "passages-later-single")

    removed = later_runs.unionByName(later_single).groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("repeats"))
    return texts.join(removed, "doc_id", "left").mapInArrow(cut, "doc_id long, n_bytes long, starts array<long>, ends array<long>, kept binary")
