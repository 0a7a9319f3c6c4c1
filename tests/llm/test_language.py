"""Test GRU gradients against finite differences, and language identification against held-out labels."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, lit, when

from doortally.llm import gru, language, queries
from tests.llm import corpus
from tests.llm.corpus import create_documents_df, collect_records
from tests.rows import values

# Synthetic languages. The first two use the same letters in reverse order, so distinguishing them requires recurrent state.
SYLLABLES = {
    "up": ["abc", "abcabc"],
    "down": ["cba", "cbacba"],
    "greek": ["λο", "γος", "μη"],
}


def generate_sentence(rng, lang, length):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=2)) for _ in range(length))


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(1)
    rows = [
        (n, generate_sentence(rng, lang, 30), lang)
        for n, lang in enumerate(["up"] * 200 + ["down", "greek"] * 10)
    ]
    return [
        *rows,
        rows[0],
        (None, rows[1][1], "up"),
        (900, None, "up"),
        (901, "123", "digits"),
        (902, "abc", None),
    ]


@pytest.fixture(scope="module")
def model(spark, labelled):
    return language.train_language_model(
        create_documents_df(spark, labelled), max_examples=60, steps=80
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.Network.untrained(classes=3, units=4, random=rng, dtype=np.float64)
    symbols = rng.integers(3, size=(7, 5))
    labels = rng.integers(3, size=5)
    symbols[4:, 1] = gru.PAD

    def compute_loss():
        true_class_probs = network.probabilities(symbols)[labels, :, np.arange(5)].T
        return -np.log(true_class_probs[symbols != gru.PAD]).mean()

    for weights, gradient in zip(
        network, network.gradients(symbols, labels), strict=True
    ):
        active_weights = weights[:, :, :3] if weights is network.inputs else weights
        for index in np.ndindex(active_weights.shape):
            active_weights[index] += 1e-6
            loss_plus = compute_loss()
            active_weights[index] -= 2e-6
            assert gradient[index] == pytest.approx(
                (loss_plus - compute_loss()) / 2e-6, abs=1e-7
            )
            active_weights[index] += 1e-6


def test_padding_does_not_affect_probabilities(model):
    symbols = np.frombuffer(b"abcabc cba", np.uint8).astype(int)[:, None]
    padded = np.vstack([symbols, np.full((20, 1), gru.PAD)])
    assert model.network.probabilities(padded)[:, :10] == pytest.approx(
        model.network.probabilities(symbols), abs=1e-6
    )


def test_scores_full_text_and_marks_texts_without_letters_undetermined(
    fragmented, model
):
    rng = random.Random(2)
    bilingual_text = (
        generate_sentence(rng, "up", 20_000)
        + " "
        + generate_sentence(rng, "down", 60_000)
    )
    texts = [
        generate_sentence(rng, "up", 3),
        generate_sentence(rng, "down", 3),
        "λογος",
        bilingual_text,
        None,
        "",
        " 12 + 3 🙂",
    ]
    docs_df = corpus.with_clashing_columns(
        create_documents_df(fragmented, list(enumerate(texts)))
    ).withColumn("score", lit("old"))
    rows = sorted(
        collect_records(language.identify_languages(docs_df, model)),
        key=lambda row: row["doc_id"],
    )
    assert [row["lang_pred"] for row in rows] == [
        "up",
        "down",
        "greek",
        "down",
        "und",
        "und",
        "und",
    ]
    assert dict(rows[3]["lang_scores"]) == pytest.approx(
        {"up": 0.25, "down": 0.75, "greek": 0}, abs=0.03
    )
    assert [row["score"] for row in rows[4:]] == [0, 0, 0]
    corpus.assert_clashing_columns_preserved(rows)


def test_filter_keeps_high_confidence_rows_unchanged(spark, model):
    rng = random.Random(3)
    multilingual_text = " ".join(generate_sentence(rng, lang, 50) for lang in SYLLABLES)
    docs_df = create_documents_df(
        spark,
        [
            (1, generate_sentence(rng, "up", 9)),
            (2, "λογος"),
            (3, multilingual_text),
            (4, "42"),
            (5, None),
        ],
    )
    docs_df = docs_df.withColumn("score", lit("mine"))
    assert values(
        language.filter_by_language(docs_df, model, 0.6), "doc_id", "score"
    ) == [(1, "mine"), (2, "mine")]
    assert values(
        language.filter_by_language(docs_df, model, 0.6, ["greek"]), "doc_id"
    ) == [2]


def test_training_is_independent_of_row_order(spark, labelled, model):
    retrained_model = language.train_language_model(
        create_documents_df(spark, labelled[::-1], partitions=5),
        max_examples=60,
        steps=80,
    )
    assert retrained_model.languages == model.languages == ["down", "greek", "up"]
    assert all(map(np.array_equal, retrained_model.network, model.network))


def test_model_without_labels_predicts_undetermined_and_drops_only_texts_without_letters(
    spark,
):
    docs_df = create_documents_df(spark, [(1, "some words"), (2, "123")])
    untrained_model = language.train_language_model(docs_df)
    assert (
        values(
            language.identify_languages(docs_df, untrained_model), "lang_pred", "score"
        )
        == [("und", 0)] * 2
    )
    assert values(language.filter_by_language(docs_df, untrained_model), "doc_id") == [
        1
    ]
    assert language.identify_languages(
        docs_df.limit(0), language.train_language_model(docs_df.limit(0))
    ).isEmpty()


def test_classifies_held_out_documents_without_label_leakage(spark, sample, tmp_path):
    docs_df = queries.read_table(spark, sample("sf0.01"), "documents")
    masked_lang = when(
        crc32(col("doc_id").cast("string")) % 4 == 2, "leaked"
    ).otherwise(col("lang"))
    docs_df.withColumn("lang", masked_lang).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = collect_records(
        queries.document_languages(spark, str(tmp_path))
        .filter("held_out")
        .join(docs_df, "doc_id")
    )
    assert len(rows) > 200 and all(0 <= row["score"] <= 1 for row in rows)
    assert sum(row["lang_pred"] == row["lang"] for row in rows) >= 0.97 * len(rows)
