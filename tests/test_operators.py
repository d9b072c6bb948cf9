"""Tests that compare the generic operators with naive single-task equivalents on skewed data."""

import math
from collections import Counter

import pytest

from offblock.concurrency import run_concurrently
from offblock.operators import sampling
from offblock.operators.frames import derive
from offblock.operators.numbering import (
    DenseRankIndex,
    add_row_numbers,
    with_previous_row,
)
from offblock.operators.repeats import first_per_key, last_per_key
from offblock.operators.running_sums import with_prefix_sums
from offblock.operators.sampling import flag_stratified_sample
from offblock.sources.scratch import Workspace
from tests.support import assert_same_rows, values

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def rows(spark):
    """Build a DataFrame with unevenly spaced IDs and a hot key on a third of the rows."""
    return spark.range(-1000, 2000, numPartitions=5).selectExpr(
        "id * id * id AS id", "if(id % 3 = 0, 'hot', 'key ' || pmod(id, 37)) AS key"
    )


def test_row_numbers_are_consecutive_and_ordered(rows):
    expected = derive(rows, n="row_number() OVER (ORDER BY key, id) + 99L")
    assert_same_rows(add_row_numbers(rows, ["key", "id"], "n", start=100), expected)


def test_row_numbering_preserves_schema_on_empty_input(rows):
    numbered = add_row_numbers(rows.filter("false"), ["id"], "n")
    assert (numbered.columns, numbered.count()) == (["id", "key", "n"], 0)


@pytest.mark.parametrize("block_rows", [1, 7])
def test_previous_row_matches_lag_across_blocks(rows, block_rows):
    lagged = with_previous_row(rows, ["key"], ["id"], ["id"], block_rows)
    expected = derive(rows, earlier="lag(id) OVER (PARTITION BY key ORDER BY id)")
    assert_same_rows(lagged.selectExpr("id", "key", "previous.id AS earlier"), expected)


def test_deduplication_keeps_one_entire_row_per_key(spark):
    df = spark.createDataFrame(
        [("a", 2, "x"), ("a", 1, None), (None, 3, "y")], ["k", "n", "v"]
    )
    assert values(first_per_key(df, ["k"], "n")) == [
        (None, 3, "y", 1),
        ("a", 1, None, 2),
    ]
    assert values(last_per_key(df, ["k"], "n")) == [(None, 3, "y", 1), ("a", 2, "x", 2)]


def draw_sample_ids(df, size_expr, strata=("key",), seed=1):
    return values(
        flag_stratified_sample(
            df, "id", size_expr, strata=strata, seed=seed, flag="won"
        ).filter("won")
    )


def test_stratified_sample_has_exact_sizes_and_is_deterministic(rows):
    sample = draw_sample_ids(rows, "ceil(stratum_rows / 4)")
    sizes = Counter(key for _, key in values(rows))
    assert Counter(key for _, key, _ in sample) == {
        k: math.ceil(n / 4) for k, n in sizes.items()
    }
    assert sample == draw_sample_ids(rows.repartition(3), "ceil(stratum_rows / 4)")
    assert sample != draw_sample_ids(rows, "ceil(stratum_rows / 4)", seed=2)
    assert sum(row_id < 0 for row_id, _, _ in sample) / len(sample) == pytest.approx(
        1 / 3, abs=0.06
    )


def test_multi_pass_sampling_matches_single_pass(rows, monkeypatch):
    single_pass_sample = draw_sample_ids(rows, "stratum_rows div 2")
    monkeypatch.setattr(sampling, "BUCKET_BITS", 3)
    monkeypatch.setattr(sampling, "MAX_RANKED_ROWS", 8)
    assert draw_sample_ids(rows, "stratum_rows div 2") == single_pass_sample


def test_sample_size_can_be_zero_or_exceed_stratum_size(rows):
    assert Counter(
        key for _, key, _ in draw_sample_ids(rows, "if(key = 'hot', 5000, 0)")
    ) == {"hot": 1000}


def test_sampling_works_without_strata(rows):
    assert len(draw_sample_ids(rows, "123", strata=())) == 123


def test_ranks_are_dense_for_unevenly_spaced_values(spark, rows):
    expected = derive(rows, n="row_number() OVER (ORDER BY id) + 6L")
    with Workspace(spark, "test") as workspace:
        assert_same_rows(
            DenseRankIndex(rows, "id", workspace).number(rows, "n", start=7), expected
        )


def test_prefix_sums_span_range_partitions_of_hot_key(spark, rows):
    expected = derive(rows, before="sum(id) OVER (PARTITION BY key ORDER BY id) - id")
    with Workspace(spark, "test") as workspace:
        assert_same_rows(
            with_prefix_sums(rows, ["key"], ["id"], workspace, before="id"), expected
        )


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert run_concurrently(spark, spark.range(5).count, spark.range(2).count) == [5, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(5).count, lambda: 1 / 0)
