"""Online bin packing of documents into training sequences, with a fixed number of open windows (bins) per partition."""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain, count, groupby, islice
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    rpad,
    spark_partition_id,
    struct,
)

from doortally.llm.runtime import Batches, map_batches, store
from doortally.llm.tokens import ID_TYPE, Vocabulary

_ID_BYTES = np.dtype(ID_TYPE).itemsize
_PIECES_DDL = "doc_id long, start long, doc_tokens long, ids binary, sequence_id long, offset long, leftover boolean"
_PIECES_ARROW_SCHEMA = pa.schema(
    {"doc_id": "int64", "start": "int64", "doc_tokens": "int64", "ids": "binary"}
    | {"sequence_id": "int64", "offset": "int64", "leftover": "bool"}
)
# A sequence id is the partition id followed by a counter of this many bits. The counter's top bit flags the merge pass.
_COUNTER_BITS = 32
_SEQUENCES_PER_BATCH = 2048


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // _ID_BYTES

    def part(self, start: int, end: int) -> "Piece":
        return Piece(
            self.doc_id,
            self.start + start,
            self.doc_tokens,
            self.ids[start * _ID_BYTES : end * _ID_BYTES],
        )


@dataclass
class Window:
    room: int
    pieces: list[Piece] = field(default_factory=list)

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.room -= piece.length


@dataclass
class BestFitPacker:
    """Bounded-space best-fit bin packer. ``windows`` holds the open windows, sorted fullest first."""

    capacity: int
    max_windows: int
    max_padding: int
    windows: list[Window] = field(default_factory=list)

    def place(self, piece: Piece) -> Iterator[Window]:
        """Pack a piece of any length and yield the windows that are closed as a result."""
        aligned_length = piece.length - piece.length % self.capacity
        for start in range(0, aligned_length, self.capacity):
            yield Window(0, [piece.part(start, start + self.capacity)])
        if aligned_length == piece.length:
            return
        piece = piece.part(aligned_length, piece.length)
        if (
            len(self.windows) == self.max_windows
            and self.windows[-1].room < piece.length
        ):
            fullest = self.windows.pop(0)
            if (free_space := fullest.room) > self.max_padding:
                fullest.add(piece.part(0, free_space))
                piece = piece.part(free_space, piece.length)
            yield fullest
        best_fit_idx = bisect_left(self.windows, piece.length, key=attrgetter("room"))
        window = (
            self.windows.pop(best_fit_idx)
            if best_fit_idx < len(self.windows)
            else Window(self.capacity)
        )
        window.add(piece)
        if window.room:
            insort(self.windows, window, key=attrgetter("room"))
        else:
            yield window

    def drain(self) -> Iterator[Window]:
        """Close and yield all windows, repacking underfilled ones so that at most one exceeds ``max_padding``."""
        windows, self.windows = self.windows, []
        repacker = BestFitPacker(self.capacity, 1, self.max_padding)
        for window in windows:
            if window.room <= self.max_padding:
                yield window
            else:
                for piece in window.pieces:
                    yield from repacker.place(piece)
        yield from repacker.windows


def pack_documents(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 1024,
    open_windows: int = 128,
    max_padding: int = 16,
    merge_tokens: int = 1 << 22,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens. Returns one row per piece.

    A document longer than ``capacity`` first fills whole sequences. The remainder goes into the best-fitting of
    the partition's ``open_windows``. If it fits in none, the fullest window is emitted; if that would need more
    than ``max_padding`` padding tokens, the piece is split and its prefix fills the window first. With
    ``max_padding=capacity``, a document that fits in one sequence is never split. Only the windows still open at
    the end of a partition are shuffled: they are repacked, longest piece first, with one task per ``merge_tokens``
    tokens. Each of those tasks may leave one sequence that exceeds ``max_padding``.

    A piece covers ``length`` tokens from position ``start`` of document ``doc_id``, which has ``doc_tokens`` tokens
    in total, and is placed at ``offset`` in ``sequence_id``. ``ids`` holds the token ids as little-endian 32-bit
    integers. Sequence ids are unique but not consecutive. A null or empty text yields only the end-of-text token.
    Rows with a duplicate or null id are packed like any other row.
    """
    if min(capacity, open_windows, merge_tokens) < 1:
        raise ValueError(
            "The capacity, the number of open windows and the size of a merge must be positive."
        )
    limits = {
        "capacity": capacity,
        "max_windows": open_windows,
        "max_padding": max_padding,
    }
    texts_df = docs_df.select(col("doc_id").cast("long").alias("doc_id"), "text")
    pieces_df = store(
        map_batches(
            texts_df, _pack_partition, _PIECES_DDL, vocabulary=vocabulary, **limits
        )
    )

    length = (octet_length("ids") / _ID_BYTES).cast("long")
    leftovers_df = pieces_df.filter("leftover")
    num_partitions = (
        leftovers_df.filter("offset = 0").count() * capacity
    ) // merge_tokens + 1
    leftovers_df = leftovers_df.repartition(
        num_partitions, "sequence_id"
    ).sortWithinPartitions(-length, "sequence_id", "offset")
    merged_df = map_batches(
        leftovers_df.withColumn("merge", spark_partition_id()),
        _merge_leftovers,
        _PIECES_DDL,
        **limits,
    )
    packed_df = pieces_df.filter("not leftover").union(merged_df)
    return packed_df.select(
        "doc_id",
        "start",
        length.alias("length"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def assemble_sequences(
    pieces_df: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per sequence: ``ids`` padded to ``capacity``, ``n_tokens`` and ``offsets``."""
    parts = array_sort(collect_list(struct("offset", "ids"))).alias("parts")
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    padded_ids = rpad(
        ids, capacity * _ID_BYTES, lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    return sequences_df.select(
        "sequence_id",
        padded_ids.alias("ids"),
        "n_tokens",
        col("parts.offset").alias("offsets"),
    )


def _pack_partition(batches: Batches, vocabulary: Vocabulary, **limits: int) -> Batches:
    packer = BestFitPacker(**limits)
    sequence_ids = count(TaskContext.get().partitionId() << _COUNTER_BITS)

    def iter_closed_windows() -> Iterator[Window]:
        for batch, ids, offsets in vocabulary.encode(batches):
            boundaries = offsets.tolist()
            for doc_id, start, end in zip(
                batch["doc_id"].to_pylist(), boundaries, boundaries[1:], strict=False
            ):
                yield from packer.place(
                    Piece(doc_id, 0, end - start, ids[start:end].tobytes())
                )

    yield from _windows_to_batches(iter_closed_windows(), sequence_ids, leftover=False)
    yield from _windows_to_batches(
        (window for window in packer.windows if window.room <= packer.max_padding),
        sequence_ids,
        False,
    )
    yield from _windows_to_batches(
        (window for window in packer.windows if window.room > packer.max_padding),
        sequence_ids,
        True,
    )


def _merge_leftovers(batches: Batches, **limits: int) -> Batches:
    rows = (row for batch in batches for row in batch.to_pylist())
    for partition_id, pieces in groupby(rows, itemgetter("merge")):
        packer, sequence_ids = BestFitPacker(**limits), count(
            (2 * partition_id + 1) << (_COUNTER_BITS - 1)
        )
        closed_windows = (
            window
            for row in pieces
            for window in packer.place(Piece(*map(row.get, Piece._fields)))
        )
        yield from _windows_to_batches(
            chain(closed_windows, packer.drain()), sequence_ids, leftover=False
        )


def _windows_to_batches(
    windows: Iterable[Window], sequence_ids: Iterator[int], leftover: bool
) -> Batches:
    windows = iter(windows)
    while chunk := list(islice(windows, _SEQUENCES_PER_BATCH)):
        rows = []
        for window, sequence_id in zip(chunk, sequence_ids, strict=False):
            offset = 0
            for piece in window.pieces:
                rows.append((*piece, sequence_id, offset, leftover))
                offset += piece.length
        yield pa.record_batch(
            list(map(list, zip(*rows, strict=True))), schema=_PIECES_ARROW_SCHEMA
        )
