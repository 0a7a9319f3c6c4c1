"""Tests for passage deduplication, compared against an in-memory index of all word n-grams."""

import random
from itertools import groupby

import pytest
from pyspark.sql.functions import lit

from doortally.llm import queries, sql
from doortally.llm.substrings import remove_repeated_passages, deduplicate_passages
from tests.compare import assert_tables_equal
from tests.llm import corpus
from tests.llm.corpus import (
    create_documents_df,
    generate_words,
    collect_records,
    split_words,
)
from tests.rows import values


def compute_expected_removal_masks(rows, width):
    """Map each (doc_id, text) pair to a boolean mask of the words that should be removed."""
    first_doc_ids = {}
    masks = {row: [False] * len(split_words(row[1])) for row in rows}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        words = split_words(text)
        for start in range(len(words) - width + 1):
            if (
                first_doc_ids.setdefault(tuple(words[start : start + width]), doc_id)
                < doc_id
            ):
                masks[doc_id, text][start : start + width] = [True] * width
    return masks


@pytest.mark.parametrize("width", [1, 4, 13])
def test_remaining_words_and_removed_intervals_match_reference(fragmented, width):
    rng = random.Random(width)
    passages = [generate_words(rng, length) for length in (12, 13, 14, 26, 60)] + [
        ["again"] * 30
    ]
    texts = [
        rng.choice([" ", "\n", " \t "]).join(
            word
            for _ in range(rng.randrange(5))
            for word in rng.choice(passages) + generate_words(rng, rng.randrange(3))
        )
        for _ in range(150)
    ]
    long_passage = generate_words(rng, 100_000)
    texts += [
        *corpus.EDGE_CASE_TEXTS * 2,
        " ".join(long_passage),
        " ".join(long_passage[50_000:] + passages[4]),
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    rows += [
        rows[0],
        (rows[1][0], texts[2]),
        (None, " ".join(passages[4])),
        (2**63 - 1, " ".join(passages[4])),
    ]

    result = collect_records(
        remove_repeated_passages(
            create_documents_df(fragmented, rows), width, block_bytes=50_000
        )
    )
    expected_masks = compute_expected_removal_masks(rows, width)

    def build_expected_row(doc_id, text):
        mask = expected_masks[doc_id, text]
        removed_runs = [
            list(run)
            for is_removed, run in groupby(range(len(mask)), mask.__getitem__)
            if is_removed
        ]
        remaining_words = [
            word
            for word, is_removed in zip(split_words(text), mask, strict=True)
            if not is_removed
        ]
        return (
            doc_id,
            remaining_words,
            len(mask),
            sum(mask),
            [{"start": run[0], "end": run[-1] + 1} for run in removed_runs],
        )

    actual = [
        (
            r["doc_id"],
            split_words(r["text"]),
            r["n_words"],
            r["n_removed"],
            r["removed"],
        )
        for r in result
    ]
    assert sorted(actual, key=repr) == sorted(
        (build_expected_row(*row) for row in rows), key=repr
    )


def test_preserves_whitespace_in_remaining_text(spark):
    texts = [
        "a b c",
        " x\n\ny a b c\tz\n",
        "  a b c  x ",
        "x\n a b c \n",
        " a b c ",
        "A b c a b",
        None,
    ]
    result = remove_repeated_passages(
        create_documents_df(spark, list(enumerate(texts))), window=3
    )
    assert values(result, "doc_id", "text") == list(
        enumerate(["a b c", " x\n\ny z\n", "x ", "x", "", "A b c a b", None])
    )


def test_deduplication_preserves_schema_and_drops_fully_duplicated_documents(spark):
    docs = create_documents_df(
        spark, [(1, "a b c"), (2, "a b c"), (3, "é a b c"), (4, ""), (5, None)]
    )
    docs = corpus.with_clashing_columns(docs).withColumns(
        {"n_chars": lit(99), "n_words": lit("mine")}
    )
    result = deduplicate_passages(docs, window=3)
    assert result.dtypes == docs.dtypes
    assert values(result, "doc_id", "text", "n_chars") == [
        (1, "a b c", 99),
        (3, "é", 1),
        (4, "", 99),
        (5, None, 99),
    ]
    corpus.assert_clashing_columns_preserved(collect_records(result))


def test_columns_of_any_type_pass_through(spark):
    extra_exprs = [
        "timestamp '2024-03-10 02:30:00Z'",
        "timestamp_ntz '2024-03-10 02:30:00'",
        "map('k', array(1.5))",
        "null",
    ]
    docs = create_documents_df(spark, [(1, "a b c")]).selectExpr(
        "*", *(f"{expr} AS c{n}" for n, expr in enumerate(extra_exprs))
    )
    assert deduplicate_passages(docs).collect() == docs.collect()


def test_texts_are_shuffled_only_once(spark):
    result = remove_repeated_passages(
        create_documents_df(spark, [(1, "a b"), (2, "a b")]), window=2
    )
    result.collect()
    assert "ReusedExchange" in result._jdf.queryExecution().executedPlan().toString()


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, sample):
    folder = sample("sf0.01")
    assert_tables_equal(
        queries.repeated_passages(spark, folder),
        corpus.run_reference_sql(sql.REPEATED_PASSAGES, folder),
    )
