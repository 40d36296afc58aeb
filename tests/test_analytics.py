"""Test the iterative and approximate analytics against brute-force results computed from the wide mart."""

from collections import Counter, defaultdict
from fractions import Fraction
from statistics import fmean

import numpy as np
import pandas as pd
import pytest

from tests.compare import assert_same_rows, row_counts, run_reference_sql
from tests.made_up import make_dataframe
from tidebook import schema
from tidebook.analytics import queries, structure
from tidebook.analytics.price_levels import compute_price_levels
from tidebook.models.queries import trade
from tidebook.operators.country_matrix import Tiling
from tidebook.serving import dashboard
from tidebook.serving import queries as serving

COUNTRY = "country_un_code"
COMMODITY = "commodity_fao_code"


@pytest.fixture(scope="module")
def rows(awkward) -> pd.DataFrame:
    """Return the wide mart's official and estimated rows that have a known flow and a non-null year."""
    trusted = run_reference_sql(awkward, "trusted_trade").to_pandas()
    return trusted[trusted.trade_flow_code.isin(list(schema.FLOW_LABELS))].dropna(
        subset="trade_year"
    )


@pytest.fixture(scope="module")
def exports(rows) -> pd.DataFrame:
    return rows[rows.trade_flow_code == schema.EXPORT].dropna(
        subset=[COUNTRY, COMMODITY]
    )


def test_price_levels_match_reference_after_twenty_iterations(spark, awkward, exports):
    expected = {}
    for year, year_df in exports.dropna(subset="quantity_tonnes").groupby("trade_year"):
        usd = year_df.groupby(COUNTRY).value_usd.sum()
        levels = usd / usd
        for _ in range(20):
            deflated = (
                (year_df.value_usd / year_df[COUNTRY].map(levels))
                .groupby(year_df[COMMODITY])
                .sum()
            )
            prices = deflated / year_df.groupby(COMMODITY).quantity_tonnes.sum()
            levels = (
                usd
                / (year_df.quantity_tonnes * year_df[COMMODITY].map(prices))
                .groupby(year_df[COUNTRY])
                .sum()
            )
        expected |= {
            (year, code): pytest.approx((usd[code], levels[code]), rel=1e-9)
            for code in usd.index
        }
    assert {
        row[:2]: row[2:]
        for row in queries.country_price_levels(spark, awkward).collect()
    } == expected


@pytest.mark.parametrize(
    "tiling",
    [Tiling(slices=3, bands=1), Tiling(slices=2, bands=3)],
    ids=["slices", "bands"],
)
def test_country_comparisons_are_independent_of_tiling(spark, awkward, tiling):
    totals = trade(spark, awkward)
    assert_same_rows(
        structure.compute_export_similarity(totals, tiling),
        run_reference_sql(awkward, "export_rivals"),
    )
    assert_same_rows(
        compute_price_levels(totals, 3, tiling), compute_price_levels(totals, 3)
    )


def test_complexity_matches_method_of_reflections_after_ten_iterations(
    spark, awkward, exports
):
    pair_totals, node_totals = Counter(), Counter()
    for country, commodity, usd in exports[exports.trade_year == 2022][
        [COUNTRY, COMMODITY, "value_usd"]
    ].values:
        pair = ("country", country), ("commodity", commodity)
        pair_totals[pair] += Fraction(usd)
        node_totals.update(dict.fromkeys(pair, Fraction(usd)))
    adjacency = defaultdict(list)
    for (country, commodity), usd in pair_totals.items():
        if usd / node_totals[country] >= node_totals[commodity] / pair_totals.total():
            adjacency[country].append(commodity)
            adjacency[commodity].append(country)
    scores = {node: len(neighbours) for node, neighbours in adjacency.items()}
    for _ in range(10):
        scores = {
            node: fmean(scores[neighbour] for neighbour in neighbours)
            for node, neighbours in adjacency.items()
        }

    expected = {
        node: (len(adjacency[node]), pytest.approx(score, rel=1e-9))
        for node, score in scores.items()
    }
    assert {
        row[:2]: row[2:] for row in queries.export_complexity(spark, awkward).collect()
    } == expected


def test_families_link_transitively_by_name_and_ignore_blank_names(spark):
    names = [
        ("d", "Cod"),
        ("c", " COD "),
        ("c", "Ling"),
        ("B", "ling"),
        ("e", "cod\t"),
        (None, "Cod"),
    ]
    names += [("f", " "), ("g", ""), ("h", None), ("h", None)]
    families = structure.find_commodity_families(
        make_dataframe(spark, "fao_code string, commodity_name_en string", names)
    )
    assert row_counts(families) == {(code, "B", 3): 1 for code in "Bcd"} | {
        (code, code, 1): 1 for code in "efgh"
    }


def test_families_cover_union_of_loaded_and_released_commodities(spark, awkward):
    lookups = [
        pd.read_parquet(f"{awkward}/ref_commodity.parquet"),
        run_reference_sql(awkward, "ingest_ref_commodity").to_pandas(),
    ]
    families = {
        row.fao_code: row[1:]
        for row in queries.commodity_families(spark, awkward).collect()
    }
    assert set(families) == set(pd.concat(lookups).fao_code.dropna())
    assert families["Z3"] == ("Z2", 2)


def test_approx_quantiles_are_observed_prices_within_rank_tolerance(
    spark, awkward, rows
):
    priced = rows.dropna(subset="unit_price_usd_per_tonne").fillna(
        {"isscaap_group": "none"}
    )
    groups = dict(
        iter(
            priced.groupby(
                ["isscaap_group", "trade_flow_code", "trade_year"]
            ).unit_price_usd_per_tonne
        )
    )
    estimates = queries.approx_price_quantiles(spark, awkward).fillna("none").collect()
    assert {row[:3]: row.row_count for row in estimates} == {
        key: len(prices) for key, prices in groups.items()
    }
    for row in estimates:
        prices = np.sort(groups[row[:3]])
        for quantile, price in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            ranks = np.flatnonzero(prices == price) + 1
            assert (
                np.abs(ranks - quantile * len(prices)).min() <= 0.01 * len(prices) + 1
            )


def test_cardinality_estimates_are_within_tolerance_for_every_period(
    spark, awkward, rows
):
    def expected_counts(period_df: pd.DataFrame) -> tuple:
        distinct_counts = period_df[COMMODITY].nunique(), len(
            period_df.drop_duplicates([COUNTRY, COMMODITY])
        )
        return len(period_df), *(
            pytest.approx(count, rel=0.05, abs=2) for count in distinct_counts
        )

    flows = rows.dropna(subset=[COUNTRY, COMMODITY]).groupby("trade_flow_code")
    expected = {}
    for flow, flow_df in flows:
        expected[flow, "all", None] = expected_counts(flow_df)
        for grain, column in (("year", "trade_year"), ("decade", "decade")):
            expected |= {
                (flow, grain, start): expected_counts(period_df)
                for start, period_df in flow_df.groupby(column)
            }
    assert {
        row[:3]: row[3:]
        for row in serving.approx_trade_breadth(spark, awkward).collect()
    } == expected

    range_estimates = dashboard.estimate_cardinality_between(
        dashboard.breadth_summaries(trade(spark, awkward)), 1995, 2012
    )
    assert {row[0]: row[1:] for row in range_estimates.collect()} == {
        flow: expected_counts(flow_df[flow_df.trade_year.between(1995, 2012)])
        for flow, flow_df in flows
    }


def test_preview_samples_only_mart_rows_and_covers_every_stratum(spark, awkward):
    sample = serving.stratified_preview_sample(spark, awkward, size=5)
    mart = Counter(
        zip(
            *run_reference_sql(awkward, "trusted_trade")
            .select(sample.columns[:6])
            .to_pydict()
            .values()
        )
    )
    stratum_sizes = Counter((row[0], row[3]) for row in mart.elements())
    sampled_rows = sample.collect()
    assert Counter(row[:6] for row in sampled_rows) <= mart
    assert Counter(
        (row.trade_flow_code, row.trade_year, row.stratum_rows) for row in sampled_rows
    ) == {(*stratum, size): min(size, 5) for stratum, size in stratum_sizes.items()}
