"""Periodic runs of words, found in a grammar instead of the text.

Frequent neighbours are replaced by a new symbol, again and again (Re-Pair), until every
text is one symbol.  However often a passage occurs, it is then one symbol, whose own
runs are searched once: those that cross the boundary between its two halves.  They are
carried over to all places where the symbol stands; what is only the part of a longer run
falls away.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has at least so many words, and so many times its period.
MIN_WORDS, MIN_PERIODS = 6, 4
#: Words whose texts share a grammar; a longer text has one of its own.
WORDS_AT_ONCE = 200_000
#: Periods that are tried in one step, over all symbols.
TRIALS_AT_ONCE = 1 << 21

_SCATTER = 0x9E3779B1


class Symbols(NamedTuple):
    """Each symbol's first place, the size of its left half and its size; and all places where symbols stand."""

    first: np.ndarray
    left: np.ndarray
    size: np.ndarray
    symbol: np.ndarray
    place: np.ndarray


def _replaced(key: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Which neighbours become one symbol: those more frequent than the ones they overlap; ``count`` is 0 at the end of a text.

    In a chain of equal neighbours, every other one is replaced.
    """
    # equal counts are told apart by a scattered order, or long texts would be replaced from one end to the other
    rank = (count << 32) + (key * _SCATTER & 0xFFFFFFFF)
    rank[count == 0] = -1
    before, after = np.r_[-2, rank[:-1]], np.r_[rank[1:], -2]
    chain_start = np.flatnonzero(rank != before)
    chain = np.repeat(np.arange(len(chain_start)), np.diff(np.r_[chain_start, len(rank)]))
    chain_end = np.r_[chain_start[1:], len(rank)] - 1
    top = (rank[chain_start] > before[chain_start]) & (rank[chain_end] > after[chain_end])
    return top[chain] & ((np.arange(len(rank)) - chain_start[chain]) % 2 == 0) & (count > 0)


def grammar(words: np.ndarray, texts: np.ndarray) -> Symbols:
    """Replace neighbouring words of the same text by symbols until each text is one symbol.

    Each round replaces all pairs that are the most frequent around, so the number of
    rounds grows with the logarithm of the longest text.
    """
    symbol, text = words.astype(np.int64), texts
    place, size = np.arange(len(words)), np.ones(len(words), dtype=np.int64)
    known, parts = int(symbol.max(initial=-1)) + 1, []
    made = 0
    while len(symbol) > 1 and (together := text[1:] == text[:-1]).any():
        pair = symbol[:-1] * known + symbol[1:]
        _, key, count = np.unique(pair[together], return_inverse=True, return_counts=True)
        keys, counts = np.zeros(len(pair), dtype=np.int64), np.zeros(len(pair), dtype=np.int64)
        keys[together], counts[together] = key, count[key]
        at = np.flatnonzero(_replaced(keys, counts))
        _, first, new = np.unique(keys[at], return_index=True, return_inverse=True)
        whole = size[at] + size[at + 1]
        parts.append((place[at][first], size[at][first], whole[first], made + new, place[at]))
        symbol[at], size[at] = known + new, whole
        kept = np.ones(len(symbol), dtype=bool)
        kept[at + 1] = False
        symbol, size, place, text = symbol[kept], size[kept], place[kept], text[kept]
        # symbols are numbered anew, so that pairs of them fit into 64 bits
        symbol, known = pd.factorize(symbol)[0], len(symbol) + 1
        made += len(first)
    if not parts:
        return Symbols(*[np.empty(0, dtype=np.int64)] * 5)
    return Symbols(*[np.concatenate(column) for column in zip(*parts, strict=True)])


def _likely_periods(words: np.ndarray, middle: np.ndarray, left: np.ndarray, right: np.ndarray) -> Iterator[tuple[int, int, bool]]:
    """Symbol, period and side: where the two periods before or after a symbol's middle may be equal.

    Three words of the period are compared.
    """
    periods = (left + right) // MIN_PERIODS
    ends = np.cumsum(periods)
    start = 0
    while start < len(periods):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] - periods[start] + TRIALS_AT_ONCE, side="right")))
        number = np.repeat(np.arange(start, stop), periods[start:stop])
        period = np.arange(len(number)) - np.repeat(ends[start:stop] - periods[start:stop] - (ends[start] - periods[start]), periods[start:stop]) + 1
        found = []
        for after, room in ((False, left), (True, right)):
            fits = np.flatnonzero(2 * period <= room[number])
            n, q = number[fits], period[fits]
            for offset in (0, -1, -2):
                at = middle[n] + (offset % q if after else offset % q - 2 * q)
                same = words[at] == words[at + q]
                n, q = n[same], q[same]
            found.append((n, q, np.full(len(n), after)))
        n, q, after = (np.concatenate(column) for column in zip(*found, strict=True))
        order = np.lexsort((q, n))
        yield from zip(n[order].tolist(), q[order].tolist(), after[order].tolist(), strict=True)
        start = stop


def _extent(words: np.ndarray, low: int, high: int, at: int, period: int) -> tuple[int, int]:
    """The longest stretch within ``low`` to ``high`` around ``at`` whose words equal those a period later."""

    def reach(step: int, limit: int) -> int:
        done, width = 0, 16
        while done < limit:
            width = min(width, limit - done)
            one = words[at + done : at + done + width] if step > 0 else words[at - done - width : at - done][::-1]
            other = words[at + period + done : at + period + done + width] if step > 0 else words[at + period - done - width : at + period - done][::-1]
            differ = one != other
            if differ.any():
                return done + int(differ.argmax())
            done, width = done + width, 4 * width
        return done

    return at - reach(-1, at - low), at + reach(1, high - period - at) + period


def runs_of(words: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """``start, end, period`` of all runs, in the order of start and period, over texts laid end to end."""
    symbols = grammar(words, texts)
    long = np.flatnonzero(symbols.size >= MIN_WORDS)
    first, left, size = symbols.first[long], symbols.left[long], symbols.size[long]
    found: list[tuple[int, int, int, int]] = []
    current, known = -1, []
    for n, period, after in _likely_periods(words, first + left, left, size - left):
        if n != current:
            current, known = n, []
        low, high = int(first[n]), int(first[n] + size[n])
        middle = low + int(left[n])
        square = (middle, middle + 2 * period) if after else (middle - 2 * period, middle)
        # two periods within a run of a period that divides theirs belong to that run
        if any(period % q == 0 and s <= square[0] and square[1] <= e for s, e, q in known):
            continue
        start, end = _extent(words, low, high, square[0], period)
        if start <= square[0] and end >= square[1] and end - start >= max(MIN_WORDS, MIN_PERIODS * period):
            known.append((start, end, period))
            found.append((n, start - low, end - low, period))
    if not found:
        return np.empty((0, 3), dtype=np.int64)
    n, start, end, period = np.unique(np.array(found, dtype=np.int64), axis=0).T
    # every place of each symbol that has runs
    order = np.argsort(symbols.symbol, kind="stable")
    begins, stops = (np.searchsorted(symbols.symbol[order], long[n], side=side) for side in ("left", "right"))
    times = stops - begins
    which = np.repeat(np.arange(len(n)), times)
    base = symbols.place[order[np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(begins, times)]]
    runs = np.unique(np.column_stack((period[which], base + start[which], -(base + end[which]))), axis=0)
    period, start, end = runs[:, 0], runs[:, 1], -runs[:, 2]
    # within a period's runs, sorted by start, a part of a run ends no later than one before it
    offset = np.cumsum(np.r_[0, period[1:] != period[:-1]]) * (len(words) + 1)
    furthest = np.maximum.accumulate(end + offset)
    whole = np.r_[True, (end + offset)[1:] > furthest[:-1]]
    runs = np.column_stack((start, end, period))[whole]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # a multiple of a run's period is no period of its own
    smallest = np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1)]
    runs = runs[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _without_repeats(size: int, runs: np.ndarray) -> np.ndarray:
    """Which of ``size`` words stay when every run keeps its first period only."""
    change = np.zeros(size + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    return np.cumsum(change[:-1]) == 0


def find_runs(documents: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed``: each text's periodic runs, and the text with only the first period of each.

    A run is a stretch of consecutive words (separated by ASCII white space) with smallest
    period q, at least six words and four periods long, that no neighbouring word extends.
    ``runs`` lists ``start, length, period`` by start, then period; ``collapsed`` holds the
    words that stay, joined by one blank.

    NULL and empty texts have no run and collapse to an empty text.  Texts count whole: a very
    long one is worked on by itself.  Repeated rows and NULL ids each give a row of their own.
    An empty table gives an empty result.
    """
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def describe(texts: list[list[bytes]]) -> Iterator[tuple[list[dict[str, int]], str]]:
        sizes = np.array([len(words) for words in texts])
        flat = [word for words in texts for word in words]
        numbers = pd.factorize(np.array(flat, dtype=object))[0] if flat else np.empty(0, dtype=np.int64)
        found = runs_of(numbers, np.repeat(np.arange(len(texts)), sizes))
        starts = np.cumsum(sizes) - sizes
        bounds = np.searchsorted(found[:, 0], np.r_[starts, len(flat)])
        for i, words in enumerate(texts):
            runs = found[bounds[i] : bounds[i + 1]] - [starts[i], starts[i], 0]
            kept = words
            if len(runs):
                kept = [words[at] for at in np.flatnonzero(_without_repeats(len(words), runs))]
            yield [{"start": s, "length": e - s, "period": q} for s, e, q in runs.tolist()], b" ".join(kept).decode()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, held, texts = 0, 0, []
            for i, text in enumerate(batch.column(1), 1):
                texts.append((text.as_py() or "").encode().split())
                held += len(texts[-1])
                if held >= WORDS_AT_ONCE or i == len(batch):
                    runs, collapsed = zip(*describe(texts), strict=True)
                    columns = [batch.column(0).slice(start, i - start), pa.array(runs, run_type), pa.array(collapsed, pa.string())]
                    yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "runs", "collapsed"])
                    start, held, texts = i, 0, []

    schema = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, schema)
