"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import Row

from doortally.llm import jaccard, queries, sql
from tests.compare import assert_tables_equal
from tests.llm import corpus
from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    generate_words,
    shingles_of,
)
from tests.rows import values


def compute_expected_components(rows, threshold="0.8", width=5):
    shingle_sets = [shingles_of(text, width) for _, text in rows]
    components = [{n} for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if shingle_sets[a] and len(shingle_sets[a] & shingle_sets[b]) >= Fraction(
            threshold
        ) * len(shingle_sets[a] | shingle_sets[b]):
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    component_ids = [
        min((rows[n][0] for n in component if rows[n][0] is not None), default=None)
        for component in components
    ]
    return sorted(
        zip(
            (doc_id for doc_id, _ in rows),
            map(len, shingle_sets),
            component_ids,
            strict=True,
        ),
        key=repr,
    )


def collect_similarity_components(spark, rows, **options):
    return sorted(
        map(
            tuple,
            jaccard.similarity_components(
                create_documents_df(spark, rows), **options
            ).collect(),
        ),
        key=repr,
    )


def generate_near_duplicate_corpus(seed):
    """Generate (doc_id, text) rows for near-duplicate detection.

    Includes cumulative and independent edits near the similarity threshold, texts that share a
    passage, and texts with a very small vocabulary.
    """
    rng = random.Random(seed)
    texts = list(corpus.EDGE_CASE_TEXTS) * 2
    for length in (4, 9, 14, 30, 60, 150):
        edited = base = generate_words(rng, length)
        for _ in range(12):
            edited = apply_random_edits(rng, edited, 1 + length // 60)
            texts += [
                " ".join(edited),
                "\n".join(apply_random_edits(rng, base, rng.randrange(5))).upper(),
            ]
    passage = generate_words(rng, 40)
    texts += [
        " ".join(
            generate_words(rng, rng.randrange(7))
            + passage
            + generate_words(rng, rng.randrange(7))
        )
        for _ in range(40)
    ]
    texts += [
        " ".join(generate_words(rng, rng.randrange(1, 40), vocabulary=2))
        for _ in range(60)
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    return [
        *rows,
        rows[30],
        (rows[31][0], texts[150]),
        (None, texts[100]),
        (None, "only here"),
        (2**63 - 1, texts[90]),
    ]


@pytest.fixture(scope="module")
def both_results(ahead, spark):
    def compute_actual_and_expected(threshold, width, boundary):
        rows = generate_near_duplicate_corpus(seed=width + (boundary or 0))
        options = {
            "threshold": float(threshold),
            "shingle_words": width,
            "boundary": boundary,
            "block_bytes": 5000,
        }
        return collect_similarity_components(
            spark, rows, **options
        ), compute_expected_components(rows, threshold, width)

    return ahead(
        test_components_equal_those_of_all_pairs_wherever_the_boundary_lies,
        compute_actual_and_expected,
    )


@pytest.mark.parametrize(
    ("threshold", "width", "boundary"),
    [
        ("0.8", 5, None),
        ("0.8", 5, 0),
        ("0.8", 5, 27),
        ("0.8", 5, 10_000),
        ("0.5", 1, 12),
        ("1", 2, 5),
    ],
)
def test_components_equal_those_of_all_pairs_wherever_the_boundary_lies(
    both_results, threshold, width, boundary
):
    actual, expected = both_results(threshold, width, boundary)
    assert actual == expected


def test_salting_skewed_duplicates_and_posting_lists_preserves_components(hot_spark):
    rng = random.Random(4)
    base = generate_words(rng, 120)
    texts = [" ".join(apply_random_edits(rng, base, n % 3)) for n in range(45)] + [
        None,
        "alone",
    ] * 8
    assert collect_similarity_components(
        hot_spark, rows := list(enumerate(texts))
    ) == compute_expected_components(rows)


def test_threshold_is_inclusive_for_short_and_very_long_texts(spark):
    short_words = generate_words(random.Random(1), 15)
    long_words = generate_words(random.Random(2), 200_000)
    texts = [
        short_words[:12],
        short_words[:14],
        short_words[4:],
        short_words[4:-3],
        long_words,
        long_words[:160_001],
        long_words[40_000:],
    ]
    result = collect_similarity_components(spark, list(enumerate(map(" ".join, texts))))
    assert result == [
        (0, 8, 0),
        (1, 10, 0),
        (2, 7, 2),
        (3, 4, 3),
        (4, 199_996, 4),
        (5, 159_997, 4),
        (6, 159_996, 6),
    ]


def test_comparisons_scale_linearly_for_large_near_duplicate_cluster(
    spark, monkeypatch
):
    rng = random.Random(3)
    pair_counts = []
    original_similar = jaccard._similar
    base = generate_words(rng, 200)
    rows = [(n, " ".join(apply_random_edits(rng, base, 2))) for n in range(1500)]

    def spy_similar(pairs, *args):
        pair_counts.append(pairs.count())
        return original_similar(pairs, *args)

    monkeypatch.setattr(jaccard, "_similar", spy_similar)
    monkeypatch.setattr("doortally.llm.components.LINKS_PER_TASK", 100)
    assert {
        component for *_, component in collect_similarity_components(spark, rows)
    } == {0}
    assert sum(pair_counts) < 10 * len(rows)


def test_pages_sharing_only_a_template_produce_no_candidate_pairs(spark, monkeypatch):
    template = generate_words(random.Random(5), 104)
    candidate_counts = []
    original_visits = jaccard._visits
    # The most similar pages share 100 of 126 distinct shingles, just below the 0.8 threshold.
    rows = [
        (n, " ".join(template + [f"{n}.{word}" for word in range(13 + n % 10)]))
        for n in range(1500)
    ]

    def spy_visits(postings, groups, lists):
        candidate_counts.extend(values(lists, "meetings"))
        return original_visits(postings, groups, lists)

    monkeypatch.setattr(jaccard, "_visits", spy_visits)
    assert all(
        doc_id == component
        for doc_id, _, component in collect_similarity_components(spark, rows)
    )
    assert candidate_counts == []


def test_boundary_maximizes_cumulative_subset_savings():
    costs = [(4, 1, 5), (9, 6, 4), (20, 10, 15), (90, 200, 60)]
    assert (
        jaccard.find_min_cost_boundary(
            Row(max_size=a, subset_cost=b, scan_cost=c) for a, b, c in costs
        )
        == 21
    )
    assert jaccard.find_min_cost_boundary([]) == 0


def test_drop_near_duplicates_keeps_one_document_per_component_and_all_columns(spark):
    text = " ".join(generate_words(random.Random(4), 50))
    rows = [
        (3, text),
        (3, text),
        (5, text + " more"),
        (None, text),
        (7, None),
        (8, None),
        (9, "other"),
    ]
    docs_df = corpus.with_clashing_columns(create_documents_df(spark, rows))
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert values(deduplicated_df, "doc_id") == [3, 7, 8, 9]
    corpus.assert_clashing_columns_preserved(corpus.collect_records(deduplicated_df))


def test_empty_input_returns_no_rows(spark):
    assert collect_similarity_components(spark, []) == []


def test_query_matches_reference_sql(spark, sample):
    source_dir = sample("sf0.01")
    assert_tables_equal(
        queries.near_duplicate_components(spark, source_dir),
        corpus.run_reference_sql(sql.NEAR_DUPLICATE_COMPONENTS, source_dir),
    )
