"""Tests for tokenization, entropy coding and the token store."""

import json
import os
import random
import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from doortally.llm import queries, token_store, tokens
from doortally.llm.rans import FrequencyTable
from tests.llm import corpus
from tests.llm.corpus import create_documents_df, generate_words, collect_records
from tests.rows import values

FRAGMENTS = [
    *" \n\t\x0b\x1c\x85\xa0   　aZé1.'à語🙂",
    "  ",
    ",",
    "\n",
    "'s",
    "'ll",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def word_encoder(vocabulary):
    assert tokens.WordEncoder.suits(json.loads(vocabulary.definition.value))
    return tokens.WordEncoder(Tokenizer.from_str(vocabulary.definition.value))


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(word_encoder, ids_of, texts):
    ids, offsets = word_encoder.encode(pa.array(texts, pa.string()))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        ids_of(text)[:-1] for text in texts
    ]


def test_word_cache_eviction_does_not_change_token_ids(
    word_encoder, ids_of, monkeypatch
):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 10)
    for seed in range(3):
        text = " ".join(generate_words(random.Random(seed), 5000, vocabulary=3000))
        assert word_encoder.encode(pa.array([text]))[0].tolist() == ids_of(text)[:-1]


def test_other_tokenizer_types_fall_back_to_full_text_encoding(spark):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    batch = pa.record_batch({"text": ["Two  WORDS", None]})
    ((_, ids, offsets),) = tokens.Vocabulary.load(
        spark, tokenizer_path, end_id=7
    ).encode(iter([batch]))
    expected = (
        Tokenizer.from_file(tokenizer_path)
        .encode("Two  WORDS", add_special_tokens=False)
        .ids
    )
    assert (ids.tolist(), offsets.tolist()) == (
        [*expected, 7, 7],
        [0, len(expected) + 1, len(expected) + 2],
    )


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.integers(0, 3) | st.integers(0, 70_000), min_size=1, max_size=300),
    st.integers(1, 9),
)
def test_rans_round_trips_with_any_lane_count(symbols, lanes):
    table = FrequencyTable.from_bytes(
        FrequencyTable.from_counts(np.bincount(symbols)).to_bytes()
    )
    assert (
        table.decode(*table.encode(np.array(symbols), lanes), len(symbols)).tolist()
        == symbols
    )


def test_encoded_size_is_within_two_percent_of_entropy():
    symbols = np.random.default_rng(0).zipf(1.3, 300_000) % 5000
    counts = np.bincount(symbols)
    states, words = FrequencyTable.from_counts(counts).encode(symbols, lanes=256)
    assert (
        8 * (states.nbytes + words.nbytes)
        < 1.02 * -np.log2(counts[symbols] / len(symbols)).sum()
    )


def test_documents_round_trip_in_order_across_blocks(
    fragmented, vocabulary, ids_of, tmp_path
):
    rng = random.Random(1)
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *(" ".join(generate_words(rng, length)) for length in [60_000, *range(100)]),
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    rows = [*sorted([*rows, rows[20], (2**63 - 1, "last")]), (None, "after the last")]
    docs = corpus.with_clashing_columns(create_documents_df(fragmented, rows))
    folder = str(tmp_path / "token ids")
    index = token_store.write_tokens(docs, folder, vocabulary, block_tokens=500)

    stored = sorted(
        collect_records(token_store.read_tokens(index, folder)),
        key=lambda row: row["start"],
    )
    expected = [(doc_id, ids_of(text)) for doc_id, text in rows]
    assert [
        (row["doc_id"], np.frombuffer(row["ids"], "<u4").tolist()) for row in stored
    ] == expected
    assert [row["start"] + row["n_tokens"] for row in stored] == list(
        accumulate(len(ids) for _, ids in expected)
    )
    blocks = values(index, "file", "offset", "start")
    assert len(blocks) > 20 and blocks == sorted(blocks, key=lambda block: block[2])

    target_doc_id = rows[50][0]
    block_df = token_store.read_tokens(
        index.filter(f"{target_doc_id} between min_doc_id and max_doc_id"), folder
    )
    assert target_doc_id in values(block_df, "doc_id") and block_df.count() < 20


def test_detects_corruption_and_refuses_to_overwrite_store(spark, vocabulary, tmp_path):
    docs = create_documents_df(spark, [(1, "some words")])
    index = token_store.write_tokens(docs, str(tmp_path), vocabulary)
    with pytest.raises(FileExistsError):
        token_store.write_tokens(docs, str(tmp_path), vocabulary)

    block = Path(tmp_path, "blocks", *values(index, "file")).read_bytes()
    table = FrequencyTable.from_bytes((tmp_path / "frequencies").read_bytes())
    # Simulate corruption by flipping one bit in each byte in turn.
    for offset in range(len(block)):
        with pytest.raises(ValueError, match="damaged"):
            token_store.decode_block(
                block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :], table
            )
    with pytest.raises(ValueError, match="another frequency table"):
        token_store.decode_block(block, FrequencyTable.from_counts(np.ones(9, int)))


@pytest.mark.parametrize(("end_id", "id_bytes"), [(65_535, 2), (65_536, 4)])
def test_token_ids_round_trip_at_uint16_boundary(
    spark, ids_of, tmp_path, end_id, id_bytes
):
    vocabulary = tokens.Vocabulary.load(spark, end_id=end_id)
    assert vocabulary.narrowest_type().itemsize == id_bytes
    index = token_store.write_tokens(
        create_documents_df(spark, [(1, "some words")]), str(tmp_path), vocabulary
    )
    (stored,) = collect_records(token_store.read_tokens(index, str(tmp_path)))
    assert np.frombuffer(stored["ids"], "<u4").tolist() == [
        *ids_of("some words")[:-1],
        end_id,
    ]


def test_empty_input_writes_empty_store(spark, vocabulary, tmp_path):
    index = token_store.write_tokens(
        create_documents_df(spark, []), str(tmp_path), vocabulary
    )
    assert token_store.read_tokens(index, str(tmp_path)).isEmpty()


def test_query_matches_tokenizer_on_sample_data(spark, sample, ids_of):
    docs = (
        pq.read_table(f"{sample('sf0.001')}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )
    expected, start = [], 0
    for doc in docs:
        ids = np.array(ids_of(doc["text"]), "<u4")
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(map(tuple, queries.stored_tokens(spark, sample("sf0.001")).collect()))
        == expected
    )
