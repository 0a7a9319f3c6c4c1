"""Test MinHash fingerprints against exact Jaccard similarity."""

import random

import numpy as np
import pyarrow as pa
import pytest

from doortally.llm.fingerprints import MinHash
from tests.llm import corpus
from tests.llm.corpus import (
    create_documents_df,
    generate_words,
    collect_records,
    shingles_of,
)
from tests.rows import values


def estimate_similarities(spark, minhash, pairs):
    left_texts, right_texts = (
        pa.array(texts, pa.string()) for texts in zip(*pairs, strict=True)
    )
    pairs_df = spark.createDataFrame(
        pa.table({"n": range(len(pairs)), "one": left_texts, "other": right_texts})
    )
    scored_df = minhash.add_to(pairs_df, a="one", b="other").withColumn(
        "likeness", minhash.likeness("a", "b")
    )
    return np.array(
        [similarity for _, similarity in values(scored_df, "n", "likeness")]
    )


@pytest.mark.parametrize(
    "minhash",
    [MinHash(), MinHash(bins=1024, bits=1), MinHash(bins=256, bits=16)],
    ids=str,
)
@pytest.mark.parametrize("length", [20, 3000])
def test_similarity_estimate_is_unbiased_for_sparse_and_dense_bins(
    spark, minhash, length
):
    rng, pairs = random.Random(length), []
    for _ in range(150):
        words = generate_words(rng, length)
        prefix_length = rng.randrange(length // 2, length)
        pairs.append(
            (
                " ".join(words),
                " ".join(
                    words[:prefix_length] + generate_words(rng, length - prefix_length)
                ),
            )
        )
    exact_similarities = [
        len(a & b) / len(a | b) for a, b in (map(shingles_of, pair) for pair in pairs)
    ]
    errors = estimate_similarities(spark, minhash, pairs) - exact_similarities
    assert abs(errors.mean()) < 0.012 and errors.std() < 0.05


def test_edge_case_texts_match_only_equivalent_texts(fragmented):
    texts = [
        *corpus.EDGE_CASE_TEXTS[2:],
        " ".join(generate_words(random.Random(1), 300_000)),
    ]
    equivalent_pairs = [
        *zip(texts, texts, strict=True),
        (None, ""),
        (None, "\n"),
        ("A  b\tC", "a b c"),
    ]
    assert set(estimate_similarities(fragmented, MinHash(), equivalent_pairs)) == {1}
    dissimilar_pairs = [
        *zip(texts, texts[1:], strict=False),
        *((f"word{n}", f"word{n + 1}") for n in range(100)),
    ]
    assert all(
        0 <= similarity < 0.1
        for similarity in estimate_similarities(fragmented, MinHash(), dissimilar_pairs)
    )


def test_adds_fingerprint_column_to_arbitrary_input(spark):
    docs_df = corpus.with_clashing_columns(
        create_documents_df(spark, [(1, "a b"), (1, "a b"), (None, "a b")])
    )
    rows = collect_records(MinHash().add_to(docs_df))
    assert len(rows[0]["fingerprint"]) == 16 and all(
        row["fingerprint"] == rows[0]["fingerprint"] for row in rows
    )
    corpus.assert_clashing_columns_preserved(rows)
    assert MinHash().add_to(create_documents_df(spark, [])).collect() == []


def test_rejects_fingerprint_size_that_is_not_word_aligned():
    with pytest.raises(ValueError):
        MinHash(bins=10, bits=4)
