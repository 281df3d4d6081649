"""Document fingerprints from improbable features.

Every window of bytes is ranked by its entropy: the fewer bytes repeat, the more
improbable it is.  The most improbable window of each neighbourhood becomes a
feature, so the same passage yields the same features wherever it stands.
Features fill a chain of small Bloom filters, and two fingerprints are compared
by the bits that their filters share beyond chance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

#: Bytes of a feature, and how far on either side it must be the most improbable.
FEATURE, REACH = 24, 16
#: A filter's bits, the features that fill it, and the bits that each feature sets.
FILTER_BITS, FILTER_FEATURES, FEATURE_BITS = 2048, 160, 5

GAP, OUTSIDE = b"\xff" * (FEATURE - 1), np.uint32(0xFFFFFFFF)
#: Bytes of text that are fingerprinted together.
BLOCK = 500_000

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def improbable_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the features of all texts in their order, and how many each text has."""
    # bytes that no text contains keep neighbours from influencing each other; a short text is one feature
    raw = GAP.join([t.ljust(FEATURE, b"\0") for t in texts])
    lengths = np.array([max(len(t), FEATURE) for t in texts])
    starts = np.concatenate(([0], np.cumsum(lengths[:-1] + len(GAP))))
    data = np.frombuffer(raw, dtype=np.uint8)
    repeats = np.zeros(len(data), dtype=np.uint8)
    for distance in range(1, FEATURE):
        repeats[distance:] += data[distance:] == data[:-distance]
    total = np.concatenate(([0], np.cumsum(repeats, dtype=np.uint32)))
    common = (total[FEATURE:] - total[:-FEATURE]).astype(np.uint32)
    # ties are broken by content, never by place
    word = data[: len(common)].astype(np.uint32)
    for i, factor in ((5, 0x01000193), (11, 0x85EBCA6B), (17, 0xC2B2AE35), (23, 0x27D4EB2F)):
        word = (word ^ data[i : i + len(common)]) * np.uint32(factor)
    rank = (common << np.uint32(22)) | (word >> np.uint32(10))
    inside = np.zeros(len(data) + 1, dtype=np.int8)
    inside[starts] = 1
    inside[starts + lengths - FEATURE + 1] = -1
    rank[np.cumsum(inside[: len(rank)], dtype=np.int8) == 0] = OUTSIDE
    lowest, width = np.pad(rank, REACH, constant_values=OUTSIDE), 1
    while 2 * width <= 2 * REACH + 1:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    lowest = np.minimum(lowest[: len(rank)], lowest[2 * REACH + 1 - width :][: len(rank)])
    places = np.flatnonzero((rank == lowest) & (rank != OUTSIDE))
    parts = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, FEATURE)[places]).view(np.uint64)
    found = np.zeros(len(places), dtype=np.uint64)
    for column in parts.T:
        found = _mixed(found ^ column)
    return found, np.diff(np.searchsorted(places, np.append(starts, len(data))))


def fingerprints_of(texts: list[str | None]) -> list[bytes]:
    """The chained filters of each whole text; NULL counts as empty."""
    raw = [(t or "").encode() for t in texts]
    made: list[bytes] = []
    while len(made) < len(raw):
        end, held = len(made), 0
        while end < len(raw) and held < BLOCK:
            held += len(raw[end])
            end += 1
        features, counts = improbable_features(raw[len(made) : end])
        chains = -(-counts // FILTER_FEATURES)
        firsts = np.concatenate(([0], np.cumsum(chains)))
        number = np.arange(len(features)) - np.repeat(np.cumsum(counts) - counts, counts)
        base = (np.repeat(firsts[:-1], counts) + number // FILTER_FEATURES) * FILTER_BITS
        bits = np.zeros(firsts[-1] * FILTER_BITS, dtype=np.uint8)
        for i in range(FEATURE_BITS):
            bits[base + ((features >> np.uint64(11 * i)) % np.uint64(FILTER_BITS)).astype(np.int64)] = 1
        packed, size = np.packbits(bits).tobytes(), FILTER_BITS // 8
        made += [packed[a * size : b * size] for a, b in zip(firsts[:-1], firsts[1:], strict=True)]
    return made


def likeness_of(a: bytes, b: bytes) -> float:
    """Shared bits beyond chance, from 0 to 1: each filter of the shorter chain against its best match in the other."""
    if a == b:
        return 1.0
    few, many = (np.frombuffer(x, dtype=np.uint64).reshape(-1, FILTER_BITS // 64) for x in sorted((a, b), key=lambda x: (len(x), x)))
    sizes = np.bitwise_count(many).sum(axis=1, dtype=np.int64)
    score = weight = 0.0
    for one in few:
        size = int(np.bitwise_count(one).sum())
        chance = size * sizes / FILTER_BITS
        shared = np.bitwise_count(many & one).sum(axis=1, dtype=np.int64)
        score += size * float(np.clip((shared - chance) / np.maximum(np.minimum(size, sizes) - chance, 1), 0, 1).max())
        weight += size
    return score / weight


@F.pandas_udf(StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """Fingerprint of a text column as hexadecimal digits; equal texts have equal fingerprints."""
    return pd.Series([f.hex() for f in fingerprints_of(texts.tolist())], dtype=object)


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Likeness of two fingerprint columns, from 0 to 1; 0 where either is NULL."""
    return pd.Series([likeness_of(bytes.fromhex(x), bytes.fromhex(y)) if x and y else 0.0 for x, y in zip(a, b, strict=True)], dtype=float)
