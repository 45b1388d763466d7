"""Test that the models are accurate on held-out data, deterministic and free of target leakage."""

import json
import os
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerloom.catalog import get_package_jobs, load_sql_statements
from ledgerloom.learning import jobs
from ledgerloom.learning.forecast import forecast_apy
from ledgerloom.learning.segments import FEATURES, segment_wallets, wallet_traits
from ledgerloom.learning.stablecoins import classify_pools
from ledgerloom.offchain.yields import daily_apy
from ledgerloom.sources.tables import read_table
from tests.support import (
    as_tuples,
    assert_matches_sql,
    assert_rows_approx_equal,
    at,
    make_df,
    response,
    table,
)

ALT_PARTITIONING_CONF = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_wallet_features_match_sql(spark, data_dir):
    assert_matches_sql(
        jobs.wallet_segments(spark, data_dir).drop("segment"),
        load_sql_statements()["wallet_traits"],
        data_dir,
    )


def test_segments_are_compact_and_independent_of_partitioning(
    spark, sample_dir, configure
):
    result = jobs.wallet_segments(spark, sample_dir).toArrow()
    wallets_pdf = result.to_pandas()
    log_features = np.log1p(wallets_pdf[list(FEATURES)].to_numpy(float))
    scaled = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    segments = wallets_pdf.segment.to_numpy()
    assert set(segments) == set(range(5))
    centroids = np.array(
        [scaled[segments == segment].mean(axis=0) for segment in range(5)]
    )
    nearest_centroid = ((scaled[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == segments).mean() >= 0.95
    assert ((scaled - centroids[segments]) ** 2).sum() <= 0.35 * (scaled**2).sum()

    configure(ALT_PARTITIONING_CONF)
    assert_rows_approx_equal(jobs.wallet_segments(spark, sample_dir), as_tuples(result))


@pytest.mark.parametrize(
    "amounts, expected",
    [([1.0], [0]), ([1.0, 1.0], [0, 0]), ([900.0, 1.0, 1.0], [1, 0, 0])],
)
def test_handles_fewer_distinct_feature_vectors_than_segments(spark, amounts, expected):
    rows = [
        {"origin_from_address": f"w{i}", "contract_address": "t", "amount_usd": usd}
        for i, usd in enumerate(amounts)
    ]
    features_df = wallet_traits(
        table(spark, "token_transfers", rows), table(spark, "dex_swaps", [])
    )
    assert [
        row.segment for row in sorted(segment_wallets(features_df).collect())
    ] == expected


def test_forecast_is_finite_for_every_day_with_prior_value(spark, data_dir):
    result_df = jobs.pool_apy_forecast(spark, data_dir)
    assert_matches_sql(
        result_df.drop("predicted_apy"),
        load_sql_statements()["forecast_days"],
        data_dir,
    )
    assert np.isfinite(result_df.toArrow()["predicted_apy"].to_numpy()).all()


def test_forecast_beats_naive_baseline_and_is_deterministic(
    spark, sample_dir, configure
):
    result = jobs.pool_apy_forecast(spark, sample_dir).toArrow()
    forecast_pdf = result.to_pandas()
    assert (
        forecast_pdf.predicted_apy - forecast_pdf.actual_apy
    ).abs().mean() <= 0.97 * (
        forecast_pdf.previous_apy - forecast_pdf.actual_apy
    ).abs().mean()
    configure(ALT_PARTITIONING_CONF)
    assert_rows_approx_equal(
        jobs.pool_apy_forecast(spark, sample_dir), as_tuples(result)
    )


def test_forecast_has_no_lookahead_leakage(spark, sample_dir):
    yields_df = daily_apy(read_table(spark, sample_dir, "yield_responses"))
    perturbed_df = yields_df.withColumn(
        "apy", F.expr("if(day >= DATE '2024-01-25', apy * 7, apy)")
    )
    original_forecast_df, perturbed_forecast_df = (
        forecast_apy(df, "2024-01-22")
        .where("day <= DATE '2024-01-25'")
        .drop("actual_apy")
        for df in (yields_df, perturbed_df)
    )
    assert_rows_approx_equal(perturbed_forecast_df, as_tuples(original_forecast_df))


@pytest.mark.parametrize("training_rows", [0, 1, 29])
def test_forecast_beats_naive_baseline_with_little_or_no_training_data(
    spark, training_rows
):
    rng = np.random.default_rng(1)
    pool_days = [("early", day) for day in range(-training_rows, 1)]
    pool_days += [(f"pool {pool}", day) for pool in range(40) for day in range(1, 16)]
    rows = [(pool, at(day=day).date(), rng.normal(5, 0.5)) for pool, day in pool_days]
    forecast_pdf = forecast_apy(
        make_df(spark, "pool string, day date, apy double", rows), "2024-01-01"
    ).toPandas()
    mean_abs_errors = [
        (forecast_pdf[column] - forecast_pdf.actual_apy).abs().mean()
        for column in ("predicted_apy", "previous_apy")
    ]
    assert len(forecast_pdf) > 500 and mean_abs_errors[0] <= 0.97 * mean_abs_errors[1]


def test_classifier_scores_every_pool_with_history(spark, awkward_dir):
    result_df = jobs.stablecoin_pool_classifier(spark, awkward_dir)
    assert_matches_sql(
        result_df.drop("probability"), load_sql_statements()["pool_labels"], awkward_dir
    )
    assert all(0 <= row.probability <= 1 for row in result_df.collect())


def test_classifier_out_of_fold_auc_meets_threshold(spark):
    pools_df = jobs.stablecoin_pool_classifier(
        spark, str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
    )
    labelled_pdf = pd.DataFrame(
        as_tuples(pools_df.where("label IS NOT NULL")), columns=pools_df.columns
    )
    stable_scores, volatile_scores = (
        labelled_pdf.probability[labelled_pdf.label == label].to_numpy()
        for label in (True, False)
    )
    assert (stable_scores[:, None] > volatile_scores).mean() >= 0.88


def test_pool_label_does_not_leak_into_its_own_probability(spark, sample_dir):
    responses_df = read_table(spark, sample_dir, "yield_responses")
    before = classify_pools(responses_df).where("label").orderBy("pool").first()
    relabel_response = response(
        "pools",
        "all",
        json.dumps({"data": [{"pool": before.pool, "stablecoin": False}]}),
        fetched_at=at(day=99),
    )
    relabelled_df = responses_df.unionByName(
        table(spark, "yield_responses", [relabel_response])
    )
    after = classify_pools(relabelled_df).where(F.col("pool") == before.pool).first()
    assert after.label is False and after.probability == pytest.approx(
        before.probability, abs=1e-9
    )


def test_single_pool_with_empty_history_gets_neutral_probability(spark):
    responses_df = table(
        spark, "yield_responses", [response("chart", "new", {"data": []})]
    )
    assert_rows_approx_equal(classify_pools(responses_df), [("new", None, 0.5)])


@pytest.mark.parametrize("job", get_package_jobs("learning").values())
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
