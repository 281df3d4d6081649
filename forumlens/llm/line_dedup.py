"""Remove boilerplate lines, told by the number of distinct sites that carry them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.llm.tables import stored

#: log2 of the registers of a sketch, and how many standard errors around the threshold are counted exactly.
SKETCH_BITS, MARGIN_ERRORS = 10, 4


def lines_of(documents: DataFrame, min_chars: int) -> DataFrame:
    """``doc_id, line_no, site, line`` (a 64-bit hash) for every line of at least ``min_chars`` characters."""
    lines = documents.select("doc_id", "site", F.posexplode(F.split("text", "\n")).alias("line_no", "raw"))
    trimmed = F.trim(F.col("raw"), F.lit(" \t\r"))
    return lines.where(F.length(trimmed) >= min_chars).select("doc_id", "line_no", "site", F.xxhash64(trimmed).alias("line"))


def cross_site_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """``line, sites``: lines found on at least ``min_sites`` distinct sites.

    A sketch per line, merged by aggregation, gives its rough number of sites.  Lines
    whose estimate is too near the threshold to decide get an exact count.
    """
    error = MARGIN_ERRORS * 1.04 / (1 << SKETCH_BITS) ** 0.5
    spread = lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"))
    likely = stored(spread.where(F.col("sites") >= min_sites * (1 - error) - 1), "line-spread")
    sure = F.col("sites") > min_sites * (1 + error) + 1
    near = likely.where(~sure).select("line")
    exact = lines.join(near, "line").select("line", "site").distinct().groupBy("line").agg(F.count("site").alias("sites"))
    return likely.where(sure).unionByName(exact.where(F.col("sites") >= min_sites))


def strip_boilerplate(documents: DataFrame, min_sites: int = 10, min_chars: int = 1) -> DataFrame:
    """Remove every line that at least ``min_sites`` distinct sites carry.

    ``documents`` needs ``doc_id, text, site``.  Lines are compared without the blanks
    around them.  However short a line is, its sites alone decide, unless a higher
    ``min_chars`` keeps shorter ones; blank lines stay.
    Returns ``doc_id, n_lines, n_removed, text``, one row per document.

    A NULL site adds nothing to a line's spread; a NULL text stays NULL with no lines;
    an empty text is one line.  ``doc_id`` must be unique: rows that repeat it lose the
    union of their boilerplate lines.  An empty table gives an empty result.
    """
    lines = stored(lines_of(documents, min_chars), "line-hashes")
    common = stored(cross_site_lines(lines, min_sites).select("line"), "line-boilerplate")
    removed = lines.join(common, "line").groupBy("doc_id").agg(F.array_sort(F.collect_set("line_no")).alias("removed"))
    parts = documents.select("doc_id", F.split("text", "\n").alias("parts")).join(removed, "doc_id", "left")
    # what stays are the stretches between removed lines, so time grows with the number of lines only
    gone = F.coalesce("removed", F.array().cast("array<int>"))
    after, until = F.concat(F.array(F.lit(-1)), gone), F.concat(gone, F.array(F.size("parts")))
    kept = F.flatten(F.transform(F.arrays_zip(after.alias("after"), until.alias("until")), lambda gap: F.slice("parts", gap["after"] + 2, gap["until"] - gap["after"] - 1)))
    return parts.select(
        "doc_id",
        F.coalesce(F.size("parts"), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"),
        F.array_join(kept, "\n").alias("text"),
    )
