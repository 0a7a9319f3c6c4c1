"""Tests that sequence packing preserves every token, leaves no gaps and keeps padding low."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from doortally.llm import queries
from doortally.llm.packing import (
    BestFitPacker,
    Piece,
    assemble_sequences,
    pack_documents,
)
from tests.llm import corpus
from tests.llm.corpus import create_documents_df, generate_words, collect_records


def closed_by(packer, lengths):
    pieces = (
        Piece(doc_id, 0, length, bytes(4 * length))
        for doc_id, length in enumerate(lengths)
    )
    return [window for piece in pieces for window in packer.place(piece)]


def get_window_contents(windows):
    return [
        [(piece.doc_id, piece.length) for piece in window.pieces] for window in windows
    ]


def get_sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece["sequence_id"]].append((piece["offset"], piece["length"]))
    for offsets, lengths in (
        zip(*sorted(spans), strict=True) for spans in sequences.values()
    ):
        assert list(offsets) == list(accumulate(lengths[:-1], initial=0))
    return [sum(length for _, length in spans) for spans in sequences.values()]


def test_places_piece_in_best_fit_window_and_evicts_fullest():
    packer = BestFitPacker(capacity=10, max_windows=2, max_padding=10)
    assert get_window_contents(closed_by(packer, [5, 7, 2, 6, 25])) == [
        [(1, 7), (2, 2)],
        [(4, 10)],
        [(4, 10)],
        [(0, 5), (4, 5)],
    ]
    assert get_window_contents(packer.windows) == [[(3, 6)]]


def test_window_exceeding_max_padding_is_filled_before_eviction():
    packer = BestFitPacker(capacity=10, max_windows=1, max_padding=2)
    assert get_window_contents(closed_by(packer, [6, 9, 3, 7])) == [
        [(0, 6), (1, 4)],
        [(1, 5), (2, 3)],
    ]


@given(st.lists(st.integers(1, 80)), st.integers(1, 5), st.integers(0, 32))
def test_open_windows_and_padding_stay_within_limits(lengths, max_windows, max_padding):
    packer = BestFitPacker(32, max_windows, max_padding)
    windows = closed_by(packer, lengths)
    assert len(packer.windows) <= max_windows
    windows += packer.drain()
    assert sum(32 - window.room for window in windows) == sum(lengths)
    assert all(0 <= window.room <= max_padding for window in windows[:-1])


def test_every_token_is_packed_exactly_once(fragmented, vocabulary, ids_of):
    rng = random.Random(1)
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *(
            " ".join(generate_words(rng, n))
            for n in [50_000, *rng.choices(range(30), k=300)]
        ),
    ]
    rows = [*enumerate(texts), (20, texts[20]), (None, "without an id")]
    docs = corpus.with_clashing_columns(
        create_documents_df(fragmented, rows, partitions=6)
    )
    packed_df = pack_documents(
        docs, vocabulary, capacity=64, open_windows=8, max_padding=2, merge_tokens=1000
    )
    pieces = collect_records(packed_df.coalesce(1))

    packed_tokens = Counter(
        (piece["doc_id"], piece["doc_tokens"], *indexed_token)
        for piece in pieces
        for indexed_token in enumerate(
            np.frombuffer(piece["ids"], "<u4").tolist(), piece["start"]
        )
    )
    tokenized = [(doc_id, ids_of(text)) for doc_id, text in rows]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in tokenized
        for indexed_token in enumerate(ids)
    )
    lengths = get_sequence_lengths(pieces)
    assert max(lengths) == 64 and sum(length < 62 for length in lengths) <= 4

    sequences = {
        row["sequence_id"]: row
        for row in collect_records(assemble_sequences(packed_df, capacity=64, pad_id=9))
    }
    for piece in pieces:
        sequence = sequences[piece["sequence_id"]]
        assert (
            sequence["ids"].startswith(piece["ids"], 4 * piece["offset"])
            and piece["offset"] in sequence["offsets"]
        )
        padding = np.frombuffer(sequence["ids"], "<u4")[sequence["n_tokens"] :]
        assert padding.tolist() == [9] * (64 - sequence["n_tokens"])


def test_empty_input_returns_no_pieces(spark, vocabulary):
    assert pack_documents(create_documents_df(spark, []), vocabulary).isEmpty()


def test_sample_data_packs_with_under_one_percent_padding(spark, sample):
    lengths = get_sequence_lengths(
        collect_records(queries.packed_pieces(spark, sample("sf0.01")))
    )
    assert max(lengths) == 1024 and sum(lengths) > 0.99 * 1024 * len(lengths)
