"""Language identification by cross-parsing entropy.

A suffix automaton of sample text knows every substring of a language.  A text is
parsed into the longest phrases that the sample contains; the fewer phrases, the
closer the language.  Phrases are weighed by the bits that point into the sample,
so samples of unequal length compare fairly.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Texts are parsed side by side in lanes of this many symbols; a lane starts a new phrase.
LANE = 256
#: Symbols parsed at once, which bounds a task's memory.
BLOCK = 4_000_000


_BLANK = ord(" ")


@functools.cache
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def letter_bytes(text: str) -> np.ndarray:
    """The lower-cased letters of a text as UTF-8, each run of anything else as one blank.

    Bytes keep the alphabet small, and every letter of every script distinct.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
    spaced = np.where(_letters()[points], points, _BLANK).astype("<u4").tobytes().decode("utf-32-le")
    found = np.frombuffer(spaced.encode(), dtype=np.uint8)
    return found[(found != _BLANK) | np.concatenate(([True], found[:-1] != _BLANK))] if len(found) else found


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring; state 0 is the start."""
    edges: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in symbols:
        state = len(edges)
        edges.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and symbol not in edges[at]:
            edges[at][symbol] = state
            at = link[at]
        if at >= 0:
            target = edges[at][symbol]
            if length[target] == length[at] + 1:
                link[state] = target
            else:
                clone = len(edges)
                edges.append(dict(edges[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                while at >= 0 and edges[at].get(symbol) == target:
                    edges[at][symbol] = clone
                    at = link[at]
                link[target] = link[state] = clone
        last = state
    return edges


def transition_table(edges: list[dict[int, int]], width: int) -> np.ndarray:
    """Flat table over (state, symbol) whose states are row offsets.

    Where a phrase cannot go on, it holds the complement of the state in which the
    next phrase continues after its first symbol.
    """
    restart = np.zeros(width, dtype=np.int32)
    for symbol, state in edges[0].items():
        restart[symbol] = state * width
    table = np.tile(~restart, (len(edges), 1))
    for state, row in enumerate(edges):
        table[state, list(row)] = np.fromiter(row.values(), dtype=np.int32, count=len(row)) * width
    return table.ravel()


@dataclass
class LanguageModel:
    """The symbol of each byte, and for each language its transition table and the bits of one phrase."""

    alphabet: np.ndarray
    languages: list[str]
    tables: list[np.ndarray]
    phrase_bits: np.ndarray

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Phrases of each text in each language."""
        lanes = [-(-len(t) // LANE) for t in texts]
        owner = np.repeat(np.arange(len(texts)), lanes)
        starts = np.concatenate(([0], np.cumsum(lanes)))
        grid = np.zeros(starts[-1] * LANE, dtype=np.uint8)
        for text, start in zip(texts, starts[:-1], strict=True):
            grid[start * LANE : start * LANE + len(text)] = text
        filled = np.minimum(np.repeat([len(t) for t in texts], lanes) - (np.arange(len(owner)) - starts[owner]) * LANE, LANE)
        order = np.argsort(-filled, kind="stable")
        grid = np.ascontiguousarray(grid.reshape(-1, LANE)[order].T)
        active = len(order) - np.searchsorted(np.sort(filled), np.arange(LANE), side="right")
        found = np.empty((len(texts), len(self.tables)))
        for k, table in enumerate(self.tables):
            state = np.zeros(len(order), dtype=np.int32)
            ended = np.ones(len(order), dtype=np.int32)
            for row, n in zip(grid, active, strict=True):
                step = table[state[:n] + row[:n]]
                broken = step >> 31
                ended[:n] -= broken
                state[:n] = step ^ broken
            found[:, k] = np.bincount(owner[order], weights=ended, minlength=len(texts))
        return found

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language of each text and its share of the evidence."""
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        block: list[tuple[int, np.ndarray]] = []

        def settle() -> None:
            bits = self.phrases([s for _, s in block]) * self.phrase_bits
            best = bits.argmin(axis=1)
            share = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
            for (i, _), k, score in zip(block, best, share, strict=True):
                names[i], scores[i] = self.languages[k], score

        held = 0
        for i, text in enumerate(texts):
            symbols = self.alphabet[letter_bytes(text or "")]
            if self.languages and symbols.any():
                block.append((i, symbols))
                held += len(symbols)
                if held >= BLOCK:
                    settle()
                    block, held = [], 0
        if block:
            settle()
        return names, scores


def build_model(samples: dict[str, str]) -> LanguageModel:
    """Model of each language from its sample text; samples without letters are left out."""
    letters = {k: letter_bytes(t) for k, t in sorted(samples.items())}
    letters = {k: b for k, b in letters.items() if (b != _BLANK).any()}
    known = np.unique(np.concatenate([[_BLANK], *letters.values()])).astype(np.uint8)
    known = known[known != _BLANK]
    # bytes that no sample has share a symbol that ends every phrase; the blank is 0
    width = len(known) + 2
    alphabet = np.full(256, width - 1, dtype=np.uint8)
    alphabet[_BLANK], alphabet[known] = 0, np.arange(1, len(known) + 1)
    symbols = {k: alphabet[b] for k, b in letters.items()}
    tables = [transition_table(suffix_automaton(s.tolist()), width) for s in symbols.values()]
    return LanguageModel(alphabet, list(symbols), tables, np.array([np.log2(len(s) + 1) for s in symbols.values()]))


def sample_languages(labelled: DataFrame, documents_per_language: int, chars_per_document: int) -> dict[str, str]:
    """At most so many documents of each language, and so many characters of each, in an order set by ``doc_id``.

    The characters are one window at a random place of the text, also set by ``doc_id``:
    openings are often a header or licence that many texts share, in any language.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        labelled.where("lang IS NOT NULL")
        .select("doc_id", "lang", F.row_number().over(order).alias("place"))
        .where(F.col("place") <= documents_per_language)
        .select("doc_id", "place")
    )
    places = F.greatest(F.length("text") - chars_per_document, F.lit(0)) + 1
    start = (F.pmod(F.xxhash64("doc_id", F.lit("window")), places) + 1).cast("int")
    rows = (
        labelled.where("lang IS NOT NULL AND text IS NOT NULL")
        .join(F.broadcast(chosen), "doc_id")
        .select("lang", "place", F.substring("text", start, F.lit(chars_per_document)).alias("text"))
        .collect()
    )
    samples: dict[str, list[str]] = {}
    for row in sorted(rows):
        samples.setdefault(row["lang"], []).append(row["text"])
    return {lang: "\n".join(texts) for lang, texts in samples.items()}


def identify_languages(
    documents: DataFrame, labelled: DataFrame, documents_per_language: int = 100, chars_per_document: int = 200
) -> DataFrame:
    """``doc_id, lang_pred, score`` for every document, from its whole text.

    ``labelled`` has ``doc_id, text, lang``; a bounded sample of it is learned, at most
    ``documents_per_language`` texts per language, with ``chars_per_document`` characters
    from anywhere in each.
    Texts that are NULL or have no letter get ``und`` with score 0, and so does every
    text when nothing can be learned.  Ties go to the first language by name.
    """
    model = build_model(sample_languages(labelled, documents_per_language, chars_per_document))

    def identify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names, scores = model.predict(batch["text"].tolist())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": names, "score": scores})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(identify, "doc_id long, lang_pred string, score double")
