"""Tests for the ML models: accuracy on holdout data and absence of data leakage."""

import random

import numpy as np
import pandas as pd
import pytest

from tests.compare import assert_same_rows, row_counts, run_reference_sql
from tests.made_up import make_dataframe
from tidebook import schema
from tidebook.analytics.exports import LINE_KEY
from tidebook.learning import (
    forecast,
    opportunities,
    queries,
    segments,
    species,
    tonnes,
)
from tidebook.operators.country_matrix import Tiling

EXPORT_LINE_SCHEMA = "country_un_code string, commodity_fao_code string"
SERIES_SCHEMA = f"{EXPORT_LINE_SCHEMA}, trade_year bigint, export_value_usd double"
FIGURE_SCHEMA = f"trade_flow_code string, {EXPORT_LINE_SCHEMA}, trade_year bigint, value_usd double, quantity_tonnes double"
PROFILE_SCHEMA = "trade_flow_code string, country_un_code string, trade_year bigint, isscaap_group string, value_usd double"


@pytest.fixture(scope="module")
def medium(snapshots) -> str:
    return f"{snapshots}/sf0.01"


def log_errors(estimates: pd.Series, actuals: pd.Series) -> pd.Series:
    assert (np.isfinite(estimates) & (estimates > 0)).all()
    return np.log(estimates / actuals).abs().dropna()


def test_forecast_beats_last_value_baseline(spark, medium):
    series = (
        run_reference_sql(medium, "export_lines")
        .to_pandas()
        .pivot(index=LINE_KEY, columns="trade_year", values="usd")
    )
    series = series[series[2020].notna() & (series.loc[:, :2020].count(axis=1) >= 5)]
    actuals = series[[2021, 2022, 2023]].stack(future_stack=True)

    predictions = (
        queries.export_forecast(spark, medium)
        .toPandas()
        .set_index([*LINE_KEY, "trade_year"])
        .sort_index()
    )
    pd.testing.assert_series_equal(predictions.actual_usd, actuals, check_names=False)
    baseline_error = (
        np.log(actuals.unstack().div(series[2020], axis=0)).abs().stack().mean()
    )
    assert log_errors(predictions.forecast_usd, actuals).mean() < 0.95 * baseline_error


def test_holdout_years_do_not_leak_into_forecast(spark):
    def run_forecast(holdout_usd: float) -> list[float]:
        rows = [
            ("001", "F1", year, year % 3 + 1.0 if year <= 2020 else holdout_usd)
            for year in range(2005, 2024)
        ]
        series_df = make_dataframe(spark, SERIES_SCHEMA, rows)
        return sorted(
            row.forecast_usd
            for row in forecast.predict(
                series_df, forecast.fit(series_df, 2020, 3)
            ).collect()
        )

    assert run_forecast(1.0) == pytest.approx(run_forecast(1e9))


def test_tonnes_estimator_beats_median_price_baseline(spark, medium):
    trade = (
        run_reference_sql(medium, "trusted_trade")
        .to_pandas()
        .dropna(subset=schema.TRADE_KEY)
    )
    is_training = (trade.trade_year <= 2020) & trade.quantity_tonnes.notna()
    predictions = queries.tonnes_estimator(spark, medium).toPandas()
    assert sorted(predictions.value_usd) == sorted(trade[~is_training].value_usd)
    baseline_errors = log_errors(
        predictions.value_usd / trade[is_training].unit_price_usd_per_tonne.median(),
        predictions.quantity_tonnes,
    )
    assert (
        log_errors(predictions.estimated_tonnes, predictions.quantity_tonnes).median()
        < 0.6 * baseline_errors.median()
    )


def test_holdout_quantities_do_not_leak_and_unseen_codes_fall_back_to_global_price(
    spark,
):
    train_rows = [("E", "001", "F1", year, 100.0, 2.0) for year in (2018, 2019, 2020)]
    holdout_rows = [
        ("E", "001", "F1", 2021, 500.0, 1e6),
        ("I", "new", "new", 2022, 500.0, None),
    ]
    estimates_df = tonnes.estimate(
        make_dataframe(spark, FIGURE_SCHEMA, holdout_rows),
        tonnes.fit(
            make_dataframe(spark, FIGURE_SCHEMA, train_rows + holdout_rows), 2020
        ),
    )
    assert [row.estimated_tonnes for row in estimates_df.collect()] == pytest.approx(
        [10, 10]
    )


def test_hot_key_does_not_bias_estimates_for_other_commodities(spark):
    constant_price_rows = [
        ("E", "001", f"F{n}", year, 100.0, 2.0)
        for n in range(20)
        for year in range(1980, 2021)
    ]
    model = tonnes.fit(
        make_dataframe(
            spark,
            FIGURE_SCHEMA,
            constant_price_rows + [("E", "002", "F0", 1980, 5000.0, 2.0)] * 400,
        ),
        2020,
    )
    (prediction,) = tonnes.estimate(
        make_dataframe(spark, FIGURE_SCHEMA, [("E", "001", "F1", 2023, 500.0, None)]),
        model,
    ).collect()
    assert prediction.estimated_tonnes == pytest.approx(10, rel=0.05)


def test_segments_are_compact_with_correct_centroid_distances(spark, medium):
    key_cols = ["country_un_code", "trade_year"]
    exports = (
        run_reference_sql(medium, "trusted_exports")
        .to_pandas()
        .dropna(subset=key_cols)
        .astype({"trade_year": int})
    )
    assert_compact_clusters(queries.exporter_segments(spark, medium), exports)


def test_segmentation_handles_high_cardinality_species_groups(spark):
    rows = [("E", f"{n % 60:03d}", 2020, f"rare {n}", 1.0 + n % 7) for n in range(1494)]
    rows += [("E", f"{n:03d}", 2020, f"staple {n % 6}", 100.0 + n) for n in range(60)]
    exports_df = make_dataframe(spark, PROFILE_SCHEMA, rows)
    segmentation = segments.segment(exports_df, count=6, seed=1)
    assert_compact_clusters(segmentation.members, exports_df.toPandas())
    assert segmentation.means.count() == 6 * 1500


def assert_compact_clusters(members_df, exports):
    key_cols = ["country_un_code", "trade_year"]
    usd = exports.pivot_table(
        "value_usd", key_cols, "isscaap_group", "sum", fill_value=0
    )
    shares = usd.div(usd.sum(axis=1), axis=0)

    assignments = members_df.toPandas().set_index(key_cols).sort_index()
    assert assignments.index.equals(shares.index)
    assert set(assignments.segment) == set(range(6))
    distances = np.linalg.norm(
        shares.values[:, None] - shares.groupby(assignments.segment).mean().values,
        axis=2,
    )
    np.testing.assert_allclose(
        assignments.distance,
        distances[np.arange(len(assignments)), assignments.segment],
        atol=1e-9,
    )
    assert (distances.argmin(axis=1) == assignments.segment).mean() >= 0.97
    assert (assignments.distance**2).sum() <= 0.75 * (
        (shares - shares.mean()) ** 2
    ).values.sum()


def test_each_distinct_profile_gets_own_segment_when_fewer_than_k(spark):
    rows = [("E", f"{n:03d}", 2020, f"group {n % 3}", n + 1.0) for n in range(9)]
    segmentation = segments.segment(
        make_dataframe(spark, PROFILE_SCHEMA, rows), count=6, seed=1
    )
    assert row_counts(segmentation.members.select("segment", "distance")) == {
        (segment_id, 0): 3 for segment_id in range(3)
    }
    assert row_counts(segmentation.means.select("share")) == {(1,): 3, (0,): 6}


@pytest.mark.parametrize(
    ("snapshot", "least_accuracy"), [("sf0.01", 0.4), ("sf0.1", 0.8)]
)
def test_species_group_classifier_meets_minimum_accuracy(
    spark, snapshots, snapshot, least_accuracy
):
    predictions = queries.species_group_classifier(
        spark, f"{snapshots}/{snapshot}"
    ).toPandas()
    commodities = pd.read_parquet(
        f"{snapshots}/{snapshot}/ref_commodity.parquet"
    ).drop_duplicates()
    assert len(predictions) == len(
        commodities.dropna(subset=["fao_code", "commodity_name_en"])
    )
    labelled = predictions.dropna(subset="isscaap_group")
    assert (labelled.predicted_group == labelled.isscaap_group).mean() >= least_accuracy


def test_labels_do_not_leak_into_predictions_for_same_code(spark):
    commodities = [
        ("A", "Cod, dried", "own"),
        ("A", "COD, DRIED", "own too"),
        ("B", "cod", "white"),
        ("C", "123", None),
    ]
    predictions = species.predict_groups(
        make_dataframe(spark, schema.REF_COMMODITY, commodities)
    ).collect()
    assert [
        (row.predicted_group, row.disagrees)
        for row in predictions
        if row.fao_code == "A"
    ] == [("white", True)] * 2
    assert all(row.predicted_group for row in predictions)

    single_code_df = species.predict_groups(
        make_dataframe(spark, schema.REF_COMMODITY, commodities[:2])
    )
    assert row_counts(single_code_df.select("predicted_group", "disagrees")) == {
        (None, False): 2
    }


def test_recommendations_recover_holdout_export_lines_regardless_of_tiling(spark):
    rng = random.Random(6)
    train_pairs = []
    holdout_pairs = set()
    for country in range(30):
        export_pairs = [
            (f"c{country}", f"family {country % 3}, item {item}")
            for item in rng.sample(range(12), 10)
        ]
        holdout_pairs.add(export_pairs.pop())
        train_pairs += export_pairs
    train_df = make_dataframe(
        spark, EXPORT_LINE_SCHEMA, [*train_pairs, *train_pairs, ("loner", "rarity")]
    )

    recommendations = opportunities.recommend(train_df, count=3).toArrow()
    recommended_pairs = set(zip(*recommendations.select(LINE_KEY).to_pydict().values()))
    assert recommended_pairs.isdisjoint(train_pairs)
    assert holdout_pairs <= recommended_pairs
    assert_same_rows(
        opportunities.recommend(train_df, count=3, tiling=Tiling(slices=20, bands=4)),
        recommendations,
    )


def test_recommendations_beat_popularity_baseline_on_future_export_lines(
    spark, snapshots
):
    folder, cutoff_year = f"{snapshots}/sf0.1", 2005
    exports = (
        run_reference_sql(folder, "trusted_exports")
        .to_pandas()
        .dropna(subset=["country_name", "commodity_name"])
    )
    first_year = exports.groupby(LINE_KEY).trade_year.min()
    train_pairs = first_year[first_year <= cutoff_year].index
    holdout_pairs = set(first_year[first_year > cutoff_year].index)
    export_matrix = pd.crosstab(
        train_pairs.get_level_values(0), train_pairs.get_level_values(1)
    )
    popularity_baseline = (
        (export_matrix.sum() * (1 - export_matrix))
        .stack()
        .groupby(level=0, group_keys=False)
        .nlargest(10)
    )

    recommendations = queries.export_opportunities(
        spark, folder, last_year=cutoff_year
    ).toPandas()
    assert len(
        holdout_pairs.intersection(recommendations.set_index(LINE_KEY).index)
    ) > len(holdout_pairs.intersection(popularity_baseline.index))
    for columns in (
        ["country_un_code", "country_name"],
        ["commodity_fao_code", "commodity_name"],
    ):
        assert (
            recommendations.set_index(columns)
            .index.isin(exports.set_index(columns).index)
            .all()
        )


def test_recommendations_match_reference_top_n_scores(spark, awkward):
    exports = (
        run_reference_sql(awkward, "trusted_exports")
        .to_pandas()
        .dropna(subset=["country_name", "commodity_name"])
    )
    export_matrix = pd.crosstab(
        exports.country_un_code, exports.commodity_fao_code
    ).clip(upper=1)
    unit_vectors = export_matrix.div(np.sqrt(export_matrix.sum(axis=1)), axis=0)
    similarity = (unit_vectors @ unit_vectors.T) ** 4 * (1 - np.eye(len(export_matrix)))
    expected_scores = (
        (similarity @ export_matrix)
        .div(similarity.sum(axis=1), axis=0)
        .where(export_matrix == 0)
        .stack()
    )

    actual_scores = (
        queries.export_opportunities(spark, awkward, count=2)
        .toPandas()
        .set_index(LINE_KEY)
        .score
    )
    np.testing.assert_allclose(
        actual_scores, expected_scores[actual_scores.index], atol=1e-8
    )
    np.testing.assert_allclose(
        sorted(actual_scores),
        sorted(expected_scores[expected_scores > 0].groupby(level=0).nlargest(2)),
        atol=1e-8,
    )
