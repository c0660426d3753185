"""Test the Spark helpers shared by the corpus operators."""

from functools import partial

import pytest

from boomerang.llm import frames
from boomerang.session import run_concurrently


@pytest.mark.parametrize(
    "max_keys, join", [(1000, "ShuffledHashJoin"), (1, "SortMergeJoin")]
)
@pytest.mark.parametrize("how, first_kept", [("left_semi", 0), ("left_anti", 1)])
def test_uses_hash_join_only_within_key_limit(
    spark, as_if_large, monkeypatch, max_keys, join, how, first_kept
):
    monkeypatch.setattr(frames, "MAX_HASHED_KEYS", max_keys)
    docs_df, keys_df = (
        spark.range(0, 100, step).selectExpr("id", "id % 3 AS variant")
        for step in (1, 2)
    )
    filtered_df = frames.filter_by_keys(docs_df, keys_df, how)
    assert join in filtered_df._jdf.queryExecution().executedPlan().toString()
    assert sorted(row.id for row in filtered_df.collect()) == list(
        range(first_kept, 100, 2)
    )


@pytest.mark.parametrize("words, most_suspects", [(1, 1000), (1 << 20, 340)])
def test_bloom_filter_preserves_join_results_even_when_saturated(
    spark, as_if_large, monkeypatch, words, most_suspects
):
    monkeypatch.setattr(frames, "SIEVE_WORDS", words)
    docs_df, keys_df = (
        spark.range(0, 1000, step).selectExpr("id", "id % 2 AS variant")
        for step in (1, 3)
    )
    assert (
        frames.split_by_bloom_filter(docs_df, keys_df, frames.DOCUMENT_KEY)[0].count()
        <= most_suspects
    )
    assert sorted(
        row.id for row in frames.inner_join_keys(docs_df, keys_df).collect()
    ) == list(range(0, 1000, 3))
    assert sorted(
        row.id for row in frames.anti_join_keys(docs_df, keys_df).collect()
    ) == [n for n in range(1000) if n % 3]


def test_concurrent_staging_restores_session_config(spark):
    original_value = spark.conf.get(frames.SHUFFLE_CLEANUP_CONF)
    run_concurrently(
        spark, [partial(frames.stage, spark.range(10**power)) for power in range(6)]
    )
    assert spark.conf.get(frames.SHUFFLE_CLEANUP_CONF) == original_value == "false"
