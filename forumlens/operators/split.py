"""Repeatable, partition-independent train/test halves and cross-validation folds.

Assignment depends only on a seed and the comment id, through the first
8 hex digits of ``md5(seed:id)``, so every row of one comment lands in the
same half and fold whatever the partitioning, run or engine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 42
_SPACE = float(16**8)


def unit_hash(key: Column | str, seed: int | str, salt: str = "") -> Column:
    """A value in [0, 1) from the first 8 hex digits of md5(seed[salt]:key)."""
    k = F.col(key) if isinstance(key, str) else key
    h = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}{salt}:"), k.cast("string"))), 1, 8), 16, 10).cast("double")
    return h / F.lit(_SPACE)


def split_halves(df: DataFrame, key: str = "id", weights: tuple[float, float] = (0.5, 0.5), seed: int = SEED, out_col: str = "half") -> DataFrame:
    """Add ``half`` = 'train' or 'test', the train share being ``weights[0] / sum(weights)``."""
    total = float(sum(weights))
    if total <= 0 or min(weights) < 0:
        raise ValueError("weights must be non-negative with a positive sum")
    cut = weights[0] / total
    return df.withColumn(out_col, F.when(unit_hash(key, seed) < F.lit(cut), F.lit("train")).otherwise(F.lit("test")))


def assign_folds(df: DataFrame, key: str = "id", folds: int = 5, seed: int = SEED, out_col: str = "fold") -> DataFrame:
    """Add ``fold`` in 0..folds-1, independent of the train/test split."""
    if folds < 2:
        raise ValueError("need at least two folds")
    f = F.floor(unit_hash(key, seed, ":fold") * F.lit(folds)).cast("int")
    return df.withColumn(out_col, f)
