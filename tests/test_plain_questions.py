"""Natural-language questions are either answered in full or rejected. Model responses are stubbed."""

import pyarrow.parquet as pq
import pytest
from tests.made_up import COUNTRIES, write_snapshot
from tidebook.models import marts
from tidebook.serving import queries
from tidebook.serving.desk import ReadOnlySqlExecutor
from tidebook.serving.plain_language import ModelTranslator, ask
from tidebook.sources.snapshot import Snapshot

FIGURES = {
    "E 001 F1 2010 A": (10, 1),
    "E 001 F1 2022 A": (20, 1),
    "E 002 F1 2010 A": (5, 2),
    "E 002 F1 2022 E": (40, 3),
    "E 001 F2 2022 A": (7, 9),
    "E 003 F2 2011 A": (2, 600),
    "I 002 F2 2020 A": (3, 1),
    "I 001 F2 2020 X": (900, 1),
}


@pytest.fixture(scope="module")
def snapshot(spark, tmp_path_factory):
    lines = (
        [f"{key} {amounts[measure_index]}" for key, amounts in FIGURES.items()]
        for measure_index in (0, 1)
    )
    countries = [*COUNTRIES, ("003", "Côte d'Aldora, Republic of", None, None, "North")]
    return Snapshot(
        spark,
        write_snapshot(
            tmp_path_factory.mktemp("questions"), *lines, ref_country=countries
        ),
    )


@pytest.fixture(scope="module")
def desk(snapshot):
    warehouse = snapshot.sandbox("ref_country")
    mart = warehouse.mart("mart_trade_combined").replace(
        marts.trade_combined(snapshot.raw_tables())
    )
    return ReadOnlySqlExecutor(mart, warehouse.raw("ref_country"))


def test_sql_is_extracted_from_model_response_and_validated(desk):
    def echo(instructions: str, question: str) -> str:
        assert "unit_price_usd_per_tonne" in instructions
        return f"Here it is:\n```sql\n{question}\n```"

    assert ask(
        desk, "SELECT 1 FROM mart_trade_combined", ModelTranslator(echo)
    ).rows.count() == len(FIGURES)
    assert (
        ask(desk, "DROP VIEW mart_trade_combined", ModelTranslator(echo)).rows is None
    )
