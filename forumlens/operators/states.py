"""Resolving free-text flair to a US state name."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.functions.scalar import state_or_empty

# Regions of the map that are not counted as states in flair.
NOT_A_STATE = ("Puerto Rico",)


def state_names(map_states: DataFrame, exclude: Iterable[str] = NOT_A_STATE) -> DataFrame:
    """Distinct region names of the map table, minus ``exclude``: one column ``state_name``."""
    return map_states.select("state_name").where(~F.col("state_name").isin(list(exclude))).distinct()


def state_name_list(names: DataFrame) -> list[str]:
    """The names as a list; the map has one region per state and does not grow with the data."""
    return [r[0] for r in names.select("state_name").where(F.col("state_name").isNotNull()).distinct().collect()]


def with_state(df: DataFrame, names: DataFrame | list[str], flair_col: str = "author_flair_text", out_col: str = "state") -> DataFrame:
    """Add ``out_col``: the flair when it exactly equals a name in ``names``, else ''.

    The name table is tiny and fixed (one row per region) and is inlined as a set
    lookup.  A list of names (already resolved) is inlined as is.
    """
    listed = names if isinstance(names, list) else state_name_list(names)
    return df.withColumn(out_col, state_or_empty(flair_col, listed))
