"""Test that source mixing meets its target sizes using exponentially tilted sampling rates."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from doortally.llm import mixing, queries
from doortally.llm.mixing import mix_sources, plan_mix, allocate_capped_shares
from tests.llm import corpus
from tests.llm.corpus import create_documents_df, collect_records
from tests.rows import values

WEIGHTS = {"hot": 2, "grows": 1.5, "capped": 50, None: 0.8}


def group_by_source(rows):
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row["source"]].append(row)
    return rows_by_source


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = ["hot"] * 900 + ["grows", "capped", None, "unwanted"] * 200
    rows = [
        (n, "word " * int(rng.lognormvariate(3, 1) + 1), None, source)
        for n, source in enumerate(sources)
    ]
    edge_case_rows = [
        (5000 + n, text, None, "grows") for n, text in enumerate(corpus.EDGE_CASE_TEXTS)
    ]
    return [
        *rows,
        *edge_case_rows,
        rows[0],
        (None, "no id", None, "hot"),
        (6000, None, None, "wordless"),
    ]


@pytest.fixture(scope="module")
def planned(fragmented, rows):
    return collect_records(
        plan_mix(
            corpus.with_clashing_columns(create_documents_df(fragmented, rows)),
            WEIGHTS,
            scale=0.75,
        )
    )


def test_redistributes_excess_from_capped_sources_by_weight():
    assert allocate_capped_shares(100, [5, 2, 1], [1000] * 3) == [62.5, 25, 12.5]
    assert allocate_capped_shares(100, [5, 2, 1, 0], [10, 50, 1000, 1000]) == [
        10,
        50,
        40,
        0,
    ]
    assert allocate_capped_shares(100, [1, 1], [10, 0]) == [10, 0]


def test_sampling_rates_are_tilted_by_size_and_meet_targets(planned):
    rows_by_source = group_by_source(row for row in planned if row["size"])
    assert sum(
        source_rows[0]["target"] for source_rows in rows_by_source.values()
    ) == pytest.approx(0.75 * sum(r["size"] for r in planned))
    for source_rows in rows_by_source.values():
        assert sum(row["rate"] * row["size"] for row in source_rows) == pytest.approx(
            source_rows[0]["target"], rel=2e-6
        )
        tilts = [
            math.log(row["rate"]) / row["size"]
            for row in source_rows
            if 0 < row["rate"] < 2
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
    copies_by_source = {
        source: {row["copies"] for row in source_rows}
        for source, source_rows in rows_by_source.items()
    }
    assert copies_by_source == {
        "hot": {0, 1},
        "grows": {1, 2},
        "capped": {2},
        None: {0, 1},
        "unwanted": {0},
    }


def test_rounding_rates_to_copies_stays_within_half_a_document_of_target(planned, rows):
    corpus.assert_clashing_columns_preserved(planned)
    assert len(planned) == len(rows) and all(
        row["size"] == len(corpus.split_words(row["text"])) for row in planned
    )
    assert all(
        math.floor(row["rate"]) <= row["copies"] <= math.ceil(row["rate"])
        for row in planned
    )
    assert {row["copies"] for row in planned if not row["size"]} == {0}
    for source_rows in group_by_source(planned).values():
        error = (
            sum(row["copies"] * row["size"] for row in source_rows)
            - source_rows[0]["target"]
        )
        assert abs(error) <= max(row["size"] for row in source_rows) / 2


def test_mixed_corpus_matches_plan_regardless_of_row_order(spark, planned, rows):
    docs_df = create_documents_df(spark, rows[::-1], partitions=5).withColumns(
        {"copies": lit("mine"), "size": lit(-1)}
    )
    mixed_df = mix_sources(docs_df, WEIGHTS, scale=0.75)
    assert mixed_df.dtypes == docs_df.dtypes
    expected = Counter(
        (row["doc_id"], "mine") for row in planned for _ in range(row["copies"])
    )
    assert Counter(values(mixed_df, "doc_id", "copies")) == expected


def test_newton_solver_converges_with_document_length_outlier(spark):
    docs_df = create_documents_df(
        spark, [(0, "word " * 500_000), *((n, "word") for n in range(1, 101))]
    )
    long_doc_rate, *short_doc_rates = (
        rate
        for _, rate in values(
            plan_mix(docs_df, {None: 1}, 2.9999, max_copies=3), "doc_id", "rate"
        )
    )
    assert long_doc_rate == 3 and short_doc_rates == pytest.approx(
        [2.5] * 100, abs=0.02
    )


def test_empty_input_returns_no_rows_and_too_many_sources_raises(spark, monkeypatch):
    assert (
        plan_mix(create_documents_df(spark, []), queries.source_weights).collect() == []
    )
    monkeypatch.setattr(mixing, "MAX_SOURCES", 1)
    with pytest.raises(ValueError, match="sources at most"):
        plan_mix(
            create_documents_df(spark, [(1, "a", None, "x"), (2, "b", None, "y")]),
            queries.source_weights,
        )


def test_query_approximates_source_targets_on_sample_data(spark, sample):
    docs_df = queries.read_table(spark, sample("sf0.1"), "documents").select(
        "doc_id", "source"
    )
    source_groups = group_by_source(
        collect_records(
            queries.source_mix(spark, sample("sf0.1")).join(docs_df, "doc_id")
        )
    ).values()
    total_target, total_size = (
        sum(source_rows[0][column] for source_rows in source_groups)
        for column in ("target", "source_size")
    )
    assert total_target == pytest.approx(1.5 * total_size)
    for source_rows in source_groups:
        assert sum(row["taken"] for row in source_rows) == pytest.approx(
            source_rows[0]["target"], rel=0.002
        )
        assert all(row["taken"] <= 2 * row["size"] for row in source_rows)
