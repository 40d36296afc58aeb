"""Tests for read-only SQL execution and charts. The malicious statements are synthetic test inputs."""

import pyarrow.parquet as pq
import pytest

from tests.compare import row_counts, run_sql
from tests.made_up import write_snapshot
from tidebook import plain_sql
from tidebook.models import marts
from tidebook.serving import queries
from tidebook.serving.charts import BarChart, build_bar_chart
from tidebook.serving.desk import ReadOnlySqlExecutor, applied_limit
from tidebook.sources.snapshot import Snapshot

FIGURES = {
    "E 001 F1 2010 A": (10, 1),
    "E 001 F1 2022 A": (20, 1),
    "E 002 F1 2010 A": (5, 2),
    "E 002 F1 2022 E": (40, 3),
    "E 001 F2 2022 A": (7, 9),
    "I 002 F2 2020 A": (3, 1),
    "I 001 F2 2020 X": (900, 1),
}
VALUES, QUANTITIES = (
    [f"{key} {amounts[i]}" for key, amounts in FIGURES.items()] for i in (0, 1)
)


@pytest.fixture(scope="module")
def snapshot(spark, tmp_path_factory):
    return Snapshot(
        spark, write_snapshot(tmp_path_factory.mktemp("desk"), VALUES, QUANTITIES)
    )


@pytest.fixture(scope="module")
def stored(snapshot):
    warehouse = snapshot.sandbox("ref_country", "ref_commodity")
    warehouse.mart("mart_trade_combined").replace(
        marts.trade_combined(snapshot.raw_tables())
    )
    return warehouse


@pytest.fixture(scope="module")
def desk(stored):
    return ReadOnlySqlExecutor(
        stored.mart("mart_trade_combined"), stored.raw("ref_country")
    )


@pytest.mark.parametrize(
    "sql_text",
    [
        "select 1 from MART_TRADE_COMBINED ; \n",
        "SELECT make_date(10000, 1, 1), make_interval(1, 2, 3), parse_json('[1]'), NULL FROM mart_trade_combined",
        "/* drop /* nested */ it */ -- first\n(SELECT trade_year FROM mart_trade_combined) -- last",
        "SELECT 'x; DROP TABLE t --', '${spark.master}' FROM mart_trade_combined; -- done",
        "WITH other AS (SELECT * FROM mart_trade_combined) SELECT trade_year, trade_year FROM other",
        "SELECT (SELECT max(value_usd) FROM mart_trade_combined) FROM `mart_trade_combined`",
        "SELECT rank() OVER w, lag(value_usd) OVER w FROM mart_trade_combined WINDOW w AS (ORDER BY trade_year)",
        "SELECT /*+ REPARTITION(2) */ m.* FROM mart_trade_combined m LEFT JOIN VALUES (2010) t(y) ON y = trade_year",
        "SELECT n, transform(array(1.5), x -> x + n) FROM mart_trade_combined, LATERAL explode(array(trade_year)) t(n)",
        "WITH RECURSIVE up(n) AS (SELECT 1 UNION ALL SELECT n + 1 FROM up WHERE n < 7) SELECT * FROM up",
        "SELECT trade_flow_code, trade_year, median(value_usd) FROM mart_trade_combined GROUP BY ROLLUP (1, 2) "
        "UNION ALL SELECT 'none', 0, 0",
        "SELECT make_date(trade_year, 1, 1) + INTERVAL 1 DAY, map('a', struct(1)) FROM mart_trade_combined m "
        "WHERE EXISTS (SELECT 1 FROM mart_trade_combined other WHERE other.trade_year = m.trade_year)",
    ],
)
def test_single_query_on_allowed_tables_succeeds(desk, sql_text):
    result = desk.run(sql_text)
    assert (result.message, len(result.rows)) == (None, len(FIGURES))


@pytest.mark.parametrize(
    "sql_text",
    [
        "",
        "DROP VIEW mart_trade_combined",
        "SET spark.sql.runSQLOnFiles = true",
        "SELECT 1; DROP TABLE {mart}",
        "WITH t AS (SELECT * FROM {mart}) INSERT INTO {mart} SELECT * FROM t",
        "WITH t AS (SELECT 1 AS n) INSERT OVERWRITE DIRECTORY '{folder}/out' USING parquet SELECT * FROM t",
        "SELECT * FROM {other}",
        "SELECT * FROM IDENTIFIER('{other}')",
        "SELECT 1 WHERE EXISTS (SELECT 1 WHERE 0 < (SELECT count(*) FROM {other}))",
        "SELECT * FROM parquet.`{folder}/ref_commodity.parquet`",
        "SELECT java_method('java.lang.System', 'getProperty', 'user.home')",
        "SELECT (SELECT try_reflect('java.lang.System', 'getProperty', 'user.home'))",
        "SELECT TRANSFORM(trade_year) USING 'cat' FROM mart_trade_combined",
        "SELECT harbour FROM mart_trade_combined",
        "SELECT value_usd / 0 FROM mart_trade_combined",
    ],
)
def test_disallowed_or_invalid_sql_returns_error_without_side_effects(
    desk, stored, snapshot, sql_text
):
    table_names = {
        "mart": stored.mart("mart_trade_combined").full_name,
        "other": stored.raw("ref_commodity").full_name,
    }
    result = desk.run(sql_text.format(folder=snapshot.folder, **table_names))
    assert result.message
    assert (result.answered, result.rows) == (False, [])
    assert len(desk.run("SELECT trade_year FROM mart_trade_combined").rows) == len(
        FIGURES
    )


def test_query_is_cancelled_on_timeout_and_next_query_succeeds(stored):
    executor = ReadOnlySqlExecutor(
        stored.mart("mart_trade_combined"), seconds_per_statement=5
    )
    assert (
        "cancelled"
        in executor.run("SELECT max(xxhash64(id)) FROM range(1000000000000)").message
    )
    assert executor.run("SELECT 1").answered


def test_row_limit_has_default_and_maximum():
    assert [applied_limit(requested) for requested in (None, -1, 0, 1, 500, 501)] == [
        100,
        100,
        100,
        1,
        500,
        500,
    ]


def test_row_limit_respects_order_by_and_limit_clauses(desk):
    assert [
        n for (n,) in desk.run("SELECT id FROM range(1000) ORDER BY id DESC", 3).rows
    ] == [999, 998, 997]
    assert len(desk.run("SELECT id FROM range(1000) LIMIT 2", 3).rows) == 2


def test_chart_uses_first_string_and_numeric_columns_and_first_twenty_rows(desk):
    result = desk.run(
        "SELECT true, nullif(id, 0) AS y, 'same' AS x, 1.5 AS z FROM range(30) ORDER BY id"
    )
    assert build_bar_chart(result) == BarChart(
        "x", "y", [("same", n or None) for n in range(20)]
    )
    assert build_bar_chart(result, y_column="z").bars == [("same", 1.5)] * 20


@pytest.mark.parametrize(
    "sql_text", ["SELECT 1", "SELECT 'a'", "SELECT 'a', 1 WHERE false", None]
)
def test_chart_requires_string_column_numeric_column_and_rows(desk, sql_text):
    assert build_bar_chart(desk.run(sql_text)) is None


def test_requests_are_reported_and_charted_independently(spark, tmp_path):
    ranking_sql = "SELECT sum(value_usd) AS usd, country_name FROM mart_trade_combined GROUP BY 2 ORDER BY 1"
    requests = [
        (1, "SELECT * FROM ref_country", 0),
        (2, ranking_sql, 900),
        (3, None, 7),
    ]
    folder = write_snapshot(tmp_path, VALUES, QUANTITIES, sql_requests=requests)
    assert set(row_counts(queries.guarded_sql(spark, folder).drop("message"))) == {
        (1, False, 100, None, None),
        (2, True, 500, 2, 2),
        (3, False, 7, None, None),
    }
    assert set(row_counts(queries.chart_frame(spark, folder))) == {
        (2, 1, "country_name", "usd", "Brevia", 48_000),
        (2, 2, "country_name", "usd", "Aldora", 937_000),
    }


def test_result_columns_and_row_counts_match_reference_engine(spark, awkward):
    results = dict(queries.iter_sql_results(spark, awkward))
    requests = pq.read_table(f"{awkward}/sql_requests.parquet").to_pylist()
    successful_requests = [
        request for request in requests if results[request["request_id"]].answered
    ]
    assert 0 < len(successful_requests) < len(requests)
    create_view_sql = f"CREATE VIEW mart_trade_combined AS {plain_sql.statement('mart_trade_combined')}"
    for request in successful_requests:
        result = results[request["request_id"]]
        expected = run_sql(awkward, f"{create_view_sql}; {request['sql_text']}")
        assert result.schema.names == expected.column_names
        assert len(result.rows) == min(expected.num_rows, result.row_limit)


def test_queries_with_values_unsupported_in_python_succeed_alongside_failing_request(
    spark, tmp_path
):
    expressions = [
        "map(array(trade_year), value_usd)",
        "make_ym_interval(1, 2)",
        "make_date(10000, 1, 1)",
        "value_usd / 0",
    ]
    sql_template = (
        "SELECT {}, country_name, value_usd FROM mart_trade_combined ORDER BY value_usd"
    )
    requests = [
        (request_id, sql_template.format(expr), 1)
        for request_id, expr in enumerate(expressions)
    ]
    folder = write_snapshot(tmp_path, VALUES, QUANTITIES, sql_requests=requests)
    column_counts_df = queries.guarded_sql(spark, folder).select(
        "request_id", "column_count"
    )
    assert dict(column_counts_df.collect()) == {0: 3, 1: 3, 2: 3, 3: None}
    expected_bars = {
        (request_id, 1, "country_name", "value_usd", "Brevia", 3000)
        for request_id in range(3)
    }
    assert set(row_counts(queries.chart_frame(spark, folder))) == expected_bars
