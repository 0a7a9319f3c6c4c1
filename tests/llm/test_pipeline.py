"""Tests for the corpus pipeline stages, using injected invalid and duplicate documents."""

import random
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from doortally.llm.runtime import store
from tests.llm import corpus
from tests.llm.corpus import create_documents_df, collect_records, split_words


def test_each_stage_handles_injected_cases_and_preserves_clean_documents(
    spark, sample, ids_of
):
    rng, words_by_language = random.Random(1), {}
    for doc in pq.read_table(f"{sample('sf0.001')}/documents.parquet").to_pylist():
        words_by_language.setdefault(doc["lang"], set()).update(
            split_words(doc["text"])
        )

    def generate_text(language, length=200):
        return " ".join(rng.choices(sorted(words_by_language[language]), k=length))

    clean_rows = [
        (n, generate_text(language), language, f"source{n % 5}")
        for n, language in enumerate(["en", "de", "fr"] * 20)
    ]
    unique_text = generate_text("en")
    repeated_passage = " ".join(split_words(clean_rows[3][1])[50:110])
    injected_rows = [
        (100, None, "en", None),
        (101, "12 + 34 = 46", None, "source0"),
        (102, clean_rows[0][1], "en", "source1"),
        (103, clean_rows[1][1] + " und noch etwas", "de", "source1"),
        clean_rows[2],
        (104, f"{unique_text}\n{repeated_passage}", None, None),
    ]
    docs = corpus.with_clashing_columns(
        create_documents_df(spark, clean_rows + injected_rows).withColumn(
            "n_chars", F.length("text")
        )
    )
    input_dtypes, stage_outputs = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = store(stage(spark, docs, ""))
        stage_outputs.append(collect_records(docs))
    language_filtered, deduplicated, passage_deduplicated, mixed, pieces = stage_outputs

    assert sorted(row["doc_id"] for row in language_filtered) == sorted(
        [*range(60), 2, 102, 103, 104]
    )
    assert sorted(row["doc_id"] for row in deduplicated) == [*range(60), 104]
    expected_texts = {doc_id: text for doc_id, text, *_ in clean_rows} | {
        104: unique_text
    }
    assert {
        row["doc_id"]: row["text"] for row in passage_deduplicated
    } == expected_texts
    assert all(row["n_chars"] == len(row["text"]) for row in passage_deduplicated)
    corpus.assert_clashing_columns_preserved(mixed)
    copy_counts = Counter(row["doc_id"] for row in mixed)
    token_counts = Counter()
    assert (
        max(copy_counts.values()) == 2
        and abs(len(mixed) - 1.5 * len(passage_deduplicated)) <= 3
    )
    for piece in pieces:
        token_counts[piece["doc_id"]] += piece["length"]
    assert token_counts == {
        doc_id: count * len(ids_of(expected_texts[doc_id]))
        for doc_id, count in copy_counts.items()
    }


def test_empty_input_returns_no_pieces(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
