"""Packing of documents into fixed-length training sequences with a controlled source mix.

The documents of each source form one queue of tokens, cut into sequences of
equal length. Deficit round-robin serves the queues: in every window each queue
earns its target share of tokens, spends it on whole sequences, and carries the
rest into the next window. What a queue has spent after any number of windows
follows from its quota alone, so every task places its own documents; only the
queue lengths before a partition are passed on. The ends of the queues, each
shorter than a sequence, are joined at the end, so at most the last sequence
needs padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow.llm.corpus import read_corpus, written
from reelflow.llm.tokenizing import read_tokenizer, text_encoder, tokenizer_path

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, queue string, window long")


class Mixture:
    """Where each token of each queue goes.

    ``totals``: tokens per queue; ``targets``: relative weight per queue, by
    default its size, so that all queues run out together. A queue that runs
    out early leaves its place to the others.
    """

    def __init__(self, totals: dict[str, int], length: int = 1024, window: int = 64,
                 targets: dict[str, float] | None = None):
        self.length, self.names = length, sorted(totals)
        self.index = {name: i for i, name in enumerate(self.names)}
        tokens = np.array([totals[n] for n in self.names], np.int64)
        weights = np.array([(targets or totals).get(n, 0) for n in self.names], float)
        share = weights / max(weights.sum(), 1e-300)
        #: Tokens that a queue earns per window, one at least, so that every queue is served.
        self.quota = np.maximum(1, np.rint(share * window * length)).astype(np.int64)
        self.full, rest = tokens // length, tokens % length
        self.rest_at = self.full.sum() * length + np.cumsum(rest) - rest

    def served(self, queue: int, windows: np.ndarray) -> np.ndarray:
        """Sequences that ``queue`` has filled after so many windows."""
        return np.minimum(self.full[queue], windows * self.quota[queue] // self.length)

    def place(self, queue: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Global position and window of the token at ``at`` in its queue (window -1: joined ends)."""
        block = at // self.length
        window = -(-(block + 1) * self.length // self.quota[queue])
        number = np.zeros(len(at), np.int64)
        for q in range(len(self.names)):
            before = self.served(q, window - 1)
            number += before + np.where(q < queue, self.served(q, window) - before, 0)
            number += np.where(q == queue, block - before, 0)
        ends = block >= self.full[queue]
        position = np.where(ends, self.rest_at[queue] + at - self.full[queue] * self.length,
                            number * self.length + at % self.length)
        return position, np.where(ends, -1, window - 1)


def cut(queue: np.ndarray, start: np.ndarray, tokens: np.ndarray, mixture: Mixture) -> pd.DataFrame:
    """The pieces of documents that begin at ``start`` in their queue: row, start in the document, length, place."""
    length = mixture.length
    blocks = (start + tokens - 1) // length - start // length + 1
    row = np.repeat(np.arange(len(start)), blocks)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    low = np.maximum(start[row], (start[row] // length + nth) * length)
    high = np.minimum((start + tokens)[row], (start[row] // length + nth + 1) * length)
    position, window = mixture.place(queue[row], low)
    # A piece among the joined ends may reach into the next sequence.
    spill = position % length + high - low - length
    over = np.flatnonzero(spill > 0)
    pieces = pd.DataFrame({"row": row, "start": low - start[row], "length": high - low - np.maximum(spill, 0),
                           "position": position, "window": window})
    if len(over):
        more = pieces.iloc[over].copy()
        more["start"] += more["length"]
        more["position"] += more["length"]
        more["length"] = spill[over]
        pieces = pd.concat([pieces, more], ignore_index=True)
    return pieces


def pack(docs: DataFrame, tokenizer_json: str, length: int = 1024, window: int = 64, end_id: int = 0,
         targets: dict[str, float] | None = None) -> DataFrame:
    """Pieces of all documents (doc_id, source, text) in sequences of at most ``length`` tokens.

    A document's tokens are followed by ``end_id``; a null or empty text is that
    id alone. Documents are cut only where a sequence ends. A null source is a
    queue of its own. Repeated rows are packed as often as they occur; further
    columns are ignored; no documents give no pieces. ``window`` is the number
    of sequences over which the sources' shares are kept, ``targets`` their
    weights (default: as they come). The mix has one entry per source.
    """
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, used = text_encoder(tokenizer_json), TaskContext.get().partitionId(), {}
        for batch in batches:
            ids = [encoder.encode(t) + end for t in batch["text"].to_pylist()]
            n, before = [len(x) // 4 for x in ids], []
            for queue, count in zip(batch["queue"].to_pylist(), n):
                before.append(used.get(queue, 0))
                used[queue] = before[-1] + count
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part] * len(n), pa.int32()), "queue": batch["queue"], "doc_id": batch["doc_id"],
                "before": pa.array(before, pa.int64()), "n": pa.array(n, pa.int64()), "ids": pa.array(ids, pa.binary())})

    queue = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("null"))
    encoded = written(
        docs.select("doc_id", queue.alias("queue"), F.coalesce("text", F.lit("")).alias("text"))
        .mapInArrow(encode, "part int, queue string, doc_id long, before long, n long, ids binary"), "packing")

    parts = encoded.groupBy("queue", "part").agg(F.sum("n").alias("n"))
    ordered = Window.partitionBy("queue").orderBy("part")
    bases = written(parts.select("queue", "part", (F.sum("n").over(ordered) - F.col("n")).alias("base"), "n"), "packing")
    totals = {r.queue: r.n for r in bases.groupBy("queue").agg(F.sum("n").alias("n")).collect()}
    mixture = Mixture(totals, length, window, targets and {"null" if k is None else f"={k}": v for k, v in targets.items()})

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            queues = np.array([mixture.index[q] for q in batch["queue"].to_pylist()])
            base, before, n = (batch[c].to_numpy(zero_copy_only=False) for c in ("base", "before", "n"))
            pieces = cut(queues, base + before, n, mixture)
            ids, row = batch["ids"], pa.array(pieces["row"])
            text_ids = [memoryview(x.as_buffer()) for x in ids]
            crc = [zlib.crc32(text_ids[r][4 * s:4 * (s + k)])
                   for r, s, k in zip(pieces["row"].tolist(), pieces["start"].tolist(), pieces["length"].tolist())]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"].take(row), "start": pa.array(pieces["start"]),
                "length": pa.array(pieces["length"]), "ids_crc32": pa.array(crc, pa.int64()),
                "doc_tokens": batch["n"].take(row), "sequence_id": pa.array(pieces["position"] // length),
                "offset": pa.array(pieces["position"] % length), "queue": batch["queue"].take(row),
                "window": pa.array(pieces["window"])})

    return encoded.join(bases.drop("n"), ["queue", "part"]).mapInArrow(place, PIECES)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, sources mixed as they occur."""
    return pack(read_corpus(spark, base_dir, "documents"), read_tokenizer(tokenizer_path("byte_bpe_50k.json")))
