"""Pack tokenized documents into fixed windows, cutting at the best places in their order.

A window that ends inside a sentence truncates it; one that ends early is padded.
Dynamic programming over the possible cuts finds the windows with the least
padding plus truncation cost.  All windows that can end at a cut start within a
sliding range before it, so a monotone queue gives the best start in constant time.
"""

from __future__ import annotations

import base64
import functools
import os
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

#: Cost, in padding tokens, of a window that ends between sentences and within one.
SENTENCE_COST, INNER_COST = 4, 24
#: Cuts within sentences are tried at every such token.
INNER_STEP = 32
#: Tokens that one run of the optimiser covers; windows never span two runs.
RUN_TOKENS = 1 << 20

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"

PIECES = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


@functools.lru_cache(maxsize=2)
def load_encoder(tokenizer_dir: str):
    """The 50k byte-level BPE and, for each id, whether its token ends a sentence or line."""
    import tiktoken

    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    ends = np.zeros(len(ranks) + 1, dtype=bool)
    for token, rank in ranks.items():
        ends[rank] = token[-1:] in (b".", b"!", b"?", b"\n")
    return tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}), ends


def encode(encoder, text: str) -> list[int]:
    """Ids of the whole text; the end-of-text marker written in a text gets its own id."""
    return encoder.encode(text, allowed_special="all") if END_OF_TEXT in text else encoder.encode_ordinary(text)


def best_cuts(places: list[int], costs: list[float], window: int) -> list[int]:
    """Cuts with the least padding plus cost, from ``places[0]`` to ``places[-1]``.

    ``places`` ascend in steps of at most ``window``; a cut at ``places[i]`` costs
    ``costs[i]``, and a window is padded to ``window``.  Total padding is the number
    of windows times ``window`` less all tokens, so each window counts in full.
    """
    best, back = [0.0] * len(places), [0] * len(places)
    queue = deque([0])
    for i in range(1, len(places)):
        reach = places[i] - window
        while places[queue[0]] < reach:
            queue.popleft()
        back[i] = queue[0]
        value = best[i] = best[queue[0]] + window + costs[i]
        while queue and best[queue[-1]] >= value:
            queue.pop()
        queue.append(i)
    cuts = [len(places) - 1]
    while cuts[-1]:
        cuts.append(back[cuts[-1]])
    return [places[i] for i in reversed(cuts)]


def pack_run(doc_ids: list[int | None], tokens: list[np.ndarray], ends: np.ndarray, window: int, first_sequence: int) -> tuple[pa.RecordBatch, int]:
    """Pieces of the windows that hold these documents, and how many windows there are."""
    ids = np.concatenate(tokens).astype("<u4")
    limits = np.concatenate(([0], np.cumsum([len(t) for t in tokens])))
    cost = np.full(len(ids) + 1, np.inf)
    step = min(INNER_STEP, window)
    cost[::step] = INNER_COST
    cost[1:][ends[ids]] = SENTENCE_COST
    cost[limits] = 0
    places = np.flatnonzero(cost < np.inf)
    cuts = np.array(best_cuts(places.tolist(), cost[places].tolist(), window))
    bounds = np.union1d(cuts, limits)
    starts = bounds[:-1]
    doc = np.searchsorted(limits, starts, side="right") - 1
    sequence = np.searchsorted(cuts, starts, side="right") - 1
    raw = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer((bounds * 4).astype(np.int32)), pa.py_buffer(ids)])
    columns = [pa.array(doc_ids, pa.int64()).take(pa.array(doc)), starts - limits[doc], raw, np.diff(limits)[doc], first_sequence + sequence, starts - cuts[sequence]]
    names = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=names), len(cuts) - 1


def pack_documents(documents: DataFrame, tokenizer_dir: str, window: int = 1024) -> DataFrame:
    """Pack all documents, in table order, into sequences of at most ``window`` tokens.

    Each text is tokenized whole and followed by id 0 as separator.  Returns one row
    per piece: ``doc_id``, ``start`` (tokens of the document before it), ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens`` (with the separator),
    ``sequence_id`` and ``offset`` (its place in the sequence, gapless from 0).

    Every input partition packs its own rows, so nothing is shuffled.  A NULL or empty
    text gives the separator alone; a very long one fills as many sequences as it needs;
    repeated rows are packed as often as they occur; a NULL ``doc_id`` stays NULL; an empty
    table gives no piece.  ``tokenizer_dir`` must be readable on every executor.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, ends = load_encoder(tokenizer_dir)
        sequence = TaskContext.get().partitionId() << 40
        doc_ids, tokens, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encode(encoder, text.as_py() or "")
                ids.append(0)
                doc_ids.append(doc_id)
                tokens.append(np.array(ids, dtype=np.uint32))
                held += len(ids)
                if held >= RUN_TOKENS:
                    packed, used = pack_run(doc_ids, tokens, ends, window, sequence)
                    yield packed
                    sequence += used
                    doc_ids, tokens, held = [], [], 0
        if doc_ids:
            yield pack_run(doc_ids, tokens, ends, window, sequence)[0]

    return documents.select("doc_id", "text").mapInArrow(pack, PIECES)
