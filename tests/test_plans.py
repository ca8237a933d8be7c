"""Test the query plan properties and checkpoint handling needed to scale to large tables."""

import io
import re
from concurrent.futures import ThreadPoolExecutor
from contextlib import redirect_stdout
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.running import task_limits
from tickfold.plans import market, prices, risk
from tickfold.runtime import (
    run_concurrently,
    materialize,
    materialize_step,
    release_step,
    replace_step,
    scratch_scope,
)


def get_query_plan(df, mode="simple"):
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def test_scan_pushes_down_date_filters_and_prunes_columns(spark, odd_dir):
    plan = get_query_plan(
        prices.symbol_performance_stats(spark, odd_dir, period="1y"), "formatted"
    )
    assert re.search(
        r"PushedFilters: .*GreaterThan\(ts,2024-12-31\), LessThanOrEqual\(ts,2025-12-31\)",
        plan,
    )
    assert (
        "ReadSchema: struct<symbol:string,ts:date,close_price:double,fetched_at:timestamp>"
        in plan
    )


@pytest.mark.parametrize("name", prices.__all__)
def test_price_jobs_deduplicate_fetches_then_shuffle_once(spark, odd_dir, name):
    plan = get_query_plan(getattr(prices, name)(spark, odd_dir))
    assert plan.count("Exchange") == 2
    assert "partial_max_by" in plan.rsplit("Exchange", 1)[1]


def test_histories_are_broadcast_only_within_size_limit(spark, odd_dir):
    assert "_lane" not in get_query_plan(risk.aligned_return_panel(spark, odd_dir))
    with task_limits(spark, broadcastBytes=1000):
        assert "_lane" in get_query_plan(risk.aligned_return_panel(spark, odd_dir))


def test_size_estimates_do_not_compound_across_search_iterations(spark, odd_dir):
    with task_limits(spark, membersPerBlock=4):
        plan = get_query_plan(market.market_min_variance(spark, odd_dir), "cost")
    assert "sizeInBytes" in plan and not re.search(
        r"sizeInBytes=[0-9.]+E\+[0-9]{3}", plan
    )


def test_materialize_uses_shared_checkpoint_dir(spark):
    materialize(spark.range(1))
    assert (
        spark.conf.get("spark.checkpoint.dir") in spark.sparkContext.getCheckpointDir()
    )


def test_only_superseded_step_is_deleted(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/own")
    source_df = spark.read.parquet(f"{tmp_path}/own")
    first_df = replace_step(source_df, source_df)
    other_df = materialize_step(source_df)
    files = [
        Path(urlparse(df.inputFiles()[0]).path)
        for df in (source_df, first_df, other_df)
    ]
    second_df = replace_step(first_df, first_df.selectExpr("id + 1 AS id"))
    release_step(other_df.select("id"))
    assert [file.exists() for file in files] == [True, False, True]
    assert sorted(row.id for row in second_df.collect()) == [1, 2, 3]


def stored_step(spark):
    return Path(urlparse(materialize_step(spark.range(1)).inputFiles()[0]).path).parent


def test_scratch_scope_deletes_only_its_own_steps(spark):
    existing_dir = stored_step(spark)
    with ThreadPoolExecutor(1) as pool, scratch_scope(spark):
        outer_dirs = run_concurrently(spark, stored_step, [spark, spark])
        with scratch_scope(spark):
            inner_dir = stored_step(spark)
            other_thread_dir = pool.submit(stored_step, spark).result()
            release_step(materialize_step(spark.range(1)))
        outer_dirs.append(stored_step(spark))
        assert not inner_dir.exists() and all(map(Path.exists, outer_dirs))
    assert not any(map(Path.exists, outer_dirs))
    assert all(map(Path.exists, [existing_dir, other_thread_dir, stored_step(spark)]))


def test_scratch_scope_cleans_up_on_failure(spark):
    steps_dir = stored_step(spark).parent
    existing_paths = set(steps_dir.iterdir())
    with pytest.raises(Exception, match="spoilt"), scratch_scope(spark):
        materialize_step(
            materialize_step(spark.range(1)).selectExpr(
                "bigint(raise_error('spoilt')) AS id"
            )
        )
    assert set(steps_dir.iterdir()) == existing_paths


def test_interpolation_sorts_each_history_once(spark, odd_dir):
    assert (
        get_query_plan(prices.interpolate_missing_closes(spark, odd_dir)).count(
            "Sort ["
        )
        == 1
    )
