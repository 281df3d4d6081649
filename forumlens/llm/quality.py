"""Quality classifier: regularised quadratic discriminant over document statistics.

Each class is a Gaussian over transformed statistics of the whole text.  Its
covariance is shrunk towards a diagonal, so that a class with few labels stays
invertible.  The score is the posterior of the good class, from the difference of
the two log-densities; each density needs one triangular solve with the class's
stored Cholesky factor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from forumlens.llm.tables import stored

#: Bytes whose shares of a text are statistics, and the whole list of statistics.
KINDS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "stop": b".,;:'\"-()",
    "call": b"!?",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
    "line": b"\n",
}
STATISTICS = ["length", *KINDS, "word_length", "new_words", "repeated_words", "marked_words"]

_KIND_OF_BYTE = np.full(256, len(KINDS), dtype=np.intp)
for _i, _members in enumerate(KINDS.values()):
    _KIND_OF_BYTE[list(_members)] = _i
_MARKS = bytes(sorted(KINDS["symbol"] + KINDS["call"]))


def statistics(text: str | None) -> list[float]:
    """Transformed statistics of one whole text; NULL counts as empty."""
    raw = (text or "").encode()
    words = raw.split()
    n, n_words = len(raw), len(words)
    counts = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256)
    shares = np.bincount(_KIND_OF_BYTE, weights=counts, minlength=len(KINDS) + 1)[:-1] / max(n, 1)
    repeats = sum(map(bytes.__eq__, words, words[1:]))
    marked = sum(word[-1] in _MARKS for word in words)
    return [
        np.log1p(n),
        *np.log(shares + 0.002),
        np.log1p(n / max(n_words, 1)),
        np.log1p(len(set(words))) / np.log1p(max(n_words, 1)),
        np.log(repeats / max(n_words, 1) + 0.01),
        np.log(marked / max(n_words, 1) + 0.01),
    ]


@dataclass
class ClassDensity:
    """Log-density of one class: mean, inverse-ready Cholesky factor and constant term."""

    mean: np.ndarray
    factor: np.ndarray
    constant: float

    def log_density(self, x: np.ndarray) -> np.ndarray:
        z = np.linalg.solve(self.factor, (x - self.mean).T)
        return self.constant - 0.5 * np.einsum("ij,ij->j", z, z)


def fit_density(n: float, sums: np.ndarray, squares: np.ndarray, prior: float, pooled: np.ndarray, shrinkage: float) -> ClassDensity:
    """Density from a class's moments; its covariance moves by ``shrinkage`` towards the pooled variances."""
    mean = sums / n
    covariance = squares / n - np.outer(mean, mean)
    weight = min(1.0, shrinkage + len(mean) / (n + len(mean)))
    factor = np.linalg.cholesky((1 - weight) * covariance + weight * np.diag(pooled))
    return ClassDensity(mean, factor, float(np.log(prior) - np.log(np.diag(factor)).sum()))


def document_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the array ``stats`` for every document."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "stats": [statistics(t) for t in batch["text"]]})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(measure, "doc_id long, stats array<double>")


def fit_classes(labelled: DataFrame, shrinkage: float = 0.05) -> list[ClassDensity | None]:
    """Densities of class 0 and 1 from ``stats, label``; None for a class without rows.

    Only sums, one row per class, reach the driver; every labelled row counts.
    """
    d = len(STATISTICS)
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    x = [F.col("stats")[i] for i in range(d)]
    moments = labelled.groupBy("label").agg(
        F.count("*"), *[F.sum(c) for c in x], *[F.sum(x[i] * x[j]) for i, j in pairs]
    )
    found = {}
    for label, n, *sums in moments.where("label IN (0, 1)").collect():
        squares = np.zeros((d, d))
        for (i, j), value in zip(pairs, sums[d:], strict=True):
            squares[i, j] = squares[j, i] = value
        found[label] = (n, np.array(sums[:d]), squares)
    total = sum(n for n, _, _ in found.values())
    spread = np.ones(d)
    if total:
        mean = sum(s for _, s, _ in found.values()) / total
        spread = np.maximum(np.diag(sum(q for _, _, q in found.values())) / total - mean**2, 1e-4)
    return [fit_density(*found[k], found[k][0] / total, spread, shrinkage) if k in found else None for k in (0, 1)]


def good_share(x: np.ndarray, classes: list[ClassDensity | None]) -> np.ndarray:
    """Posterior of class 1 for each row of ``x``."""
    bad, good = classes
    if bad is None or good is None:
        return np.full(len(x), 0.5 if bad is good else float(bad is None))
    return 1 / (1 + np.exp(np.clip(bad.log_density(x) - good.log_density(x), -700, 700)))


def quality_of(classes: list[ClassDensity | None]) -> Callable[[Column], Column]:
    """A column function from a text to its score, for use where the text is at hand."""

    @F.pandas_udf(DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(good_share(np.array([statistics(t) for t in texts]).reshape(-1, len(STATISTICS)), classes))

    return score


def score_quality(documents: DataFrame, labelled: DataFrame, shrinkage: float = 0.05) -> DataFrame:
    """``doc_id, score`` for every document; a higher score makes label 1 likelier.

    ``documents`` needs ``doc_id, text``; ``labelled`` has ``doc_id, label``, and rows whose
    label is not 0 or 1 teach nothing.  Only the text is an input of a score.  Empty
    and NULL texts are scored like any other.  Without labels every score is 0.5,
    with one class only it is that class.  Repeated ``doc_id`` are scored each.
    """
    measured = stored(document_statistics(documents), "quality-statistics")
    classes = fit_classes(measured.join(labelled.select("doc_id", "label"), "doc_id"), shrinkage)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"doc_id": batch["doc_id"], "score": good_share(np.stack(batch["stats"]), classes)})

    return measured.mapInPandas(score, "doc_id long, score double")
