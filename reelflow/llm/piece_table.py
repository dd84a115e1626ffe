"""Fill-in-the-middle transformation of texts, held as piece tables.

A piece table keeps text in buffers that never change and describes a document
as a list of pieces, each a stretch of one buffer. Cutting a document splits
pieces, an arrangement puts them in another order between sentinels, and the
inverse order restores the text. None of these copies text: hashes and files are
fed piece by piece.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm.corpus import read_corpus

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: Where each sentinel lies in their common buffer.
SENTINELS = (PREFIX + SUFFIX + MIDDLE).encode()

#: Order of prefix (0), suffix (1) and middle (2) in each form.
ORDERS = {"psm": (0, 1, 2), "spm": (1, 0, 2)}

TEXT, MARKS = 0, 1


class Piece(NamedTuple):
    """Bytes ``start`` to ``end`` of one buffer."""
    buffer: int
    start: int
    end: int


class PieceTable:
    """A document as pieces over a text buffer and the buffer of sentinels."""

    def __init__(self, text: memoryview, pieces: list[Piece] | None = None):
        self.buffers = (text, memoryview(SENTINELS))
        self.pieces = [Piece(TEXT, 0, len(text))] if pieces is None else pieces

    def cut(self, *at: int) -> PieceTable:
        """The document with pieces split at the given byte positions, in ascending order.

        Splitting at an edge leaves an empty piece, so n cuts give n pieces more.
        """
        pieces, rest, passed = [], list(self.pieces), 0
        for position in at:
            while rest and passed + rest[0].end - rest[0].start < position:
                pieces.append(rest.pop(0))
                passed += pieces[-1].end - pieces[-1].start
            buffer, start, end = rest.pop(0)
            middle = start + position - passed
            pieces.append(Piece(buffer, start, middle))
            rest.insert(0, Piece(buffer, middle, end))
            passed = position
        return PieceTable(self.buffers[TEXT], pieces + rest)

    def arranged(self, order: tuple[int, ...]) -> PieceTable:
        """Prefix, suffix and middle in ``order``, each behind its sentinel."""
        length = len(PREFIX)
        marked = [piece for part in order for piece in (Piece(MARKS, part * length, (part + 1) * length),
                                                        self.pieces[(0, 2, 1)[part]])]
        return PieceTable(self.buffers[TEXT], marked)

    def stream(self) -> Iterator[memoryview]:
        for buffer, start, end in self.pieces:
            yield self.buffers[buffer][start:end]

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for piece in self.stream():
            digest.update(piece)
        return digest.hexdigest()


def restore(output: memoryview, form: str) -> PieceTable:
    """The text that was arranged into ``output``, as pieces of the output in their first order."""
    if form == "plain":
        return PieceTable(output)
    whole, length, end, parts = bytes(output), len(PREFIX), len(output), {}
    for part in reversed(ORDERS[form]):
        at = whole.rindex(SENTINELS[part * length:(part + 1) * length], 0, end)
        parts[part] = Piece(TEXT, at + length, end)
        end = at
    return PieceTable(output, [parts[0], parts[2], parts[1]])


class Plan(NamedTuple):
    """How a text is transformed: its form, its length and the ends of prefix and middle, in code points."""
    form: str
    n: int
    prefix_end: int
    middle_end: int


def plan(text: str, doc_id: int | None, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> Plan:
    """The plan follows from seed, id and length alone, so that it can be repeated anywhere."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    n = len(text)
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or h3 % 100 >= 100 - plain_percent:
        return Plan("plain", n, 0, 0)
    low, high = sorted((h1 % (n + 1), h2 % (n + 1)))
    return Plan("spm" if h4 % 100 < spm_percent else "psm", n, low, high)


def transform(text: str, plan: Plan) -> PieceTable:
    """The text arranged by ``plan``."""
    whole = memoryview(text.encode())
    if plan.form == "plain":
        return PieceTable(whole)
    low = len(text[:plan.prefix_end].encode())
    high = low + len(text[plan.prefix_end:plan.middle_end].encode())
    return PieceTable(whole).cut(low, high).arranged(ORDERS[plan.form])


OUTPUT = ("doc_id long, n long, form string, prefix_chars long, middle_chars long, "
          "output_sha256 string, restored_sha256 string")


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20,
                   with_text: bool = False) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text), transformed so that a model learns to fill gaps.

    Texts are cut at two code points drawn from the seed and the id. Of a
    hundred texts about ``plain_percent`` stay as they are, as do all that are
    null, empty or hold a sentinel; of the rest ``spm_percent`` in a hundred put
    the suffix first. Repeated rows are transformed alike; a null id draws as an
    empty one; further columns are ignored. ``output_sha256`` is the hash of the
    output, ``restored_sha256`` that of the text rebuilt from it.
    ``with_text`` adds the output itself.
    """

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                how = plan(text, doc_id, seed, plain_percent, spm_percent)
                table, cut = transform(text, how), how.form != "plain"
                output = b"".join(table.stream())
                row = {"doc_id": doc_id, "n": how.n, "form": how.form, "prefix_chars": how.prefix_end if cut else None,
                       "middle_chars": how.middle_end - how.prefix_end if cut else None,
                       "output_sha256": table.sha256(), "restored_sha256": restore(memoryview(output), how.form).sha256()}
                rows.append(row | {"output": output.decode()} if with_text else row)
            yield pa.RecordBatch.from_pylist(rows, schema)

    whole, digest = pa.int64(), pa.string()
    schema = pa.schema([("doc_id", whole), ("n", whole), ("form", digest), ("prefix_chars", whole), ("middle_chars", whole),
                        ("output_sha256", digest), ("restored_sha256", digest)] + [("output", digest)] * with_text)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(arrange, OUTPUT + ", output string" * with_text)


def documents_with_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents transformed: nine in ten cut, a fifth of these with the suffix first."""
    return fill_in_middle(read_corpus(spark, base_dir, "documents"))
