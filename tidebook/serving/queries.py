"""Run predefined queries, ad-hoc SQL and dashboard jobs on a snapshot folder."""

from collections.abc import Iterator, Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.models import marts
from tidebook.models.queries import exports, trade, trusted_rows
from tidebook.operators.combine import stack
from tidebook.serving import dashboard, questions
from tidebook.serving.charts import build_bar_chart
from tidebook.serving.desk import (
    DEFAULT_TIMEOUT_SECONDS,
    QueryResult,
    ReadOnlySqlExecutor,
)
from tidebook.serving.plain_language import Reply, ask
from tidebook.session import create_report_df, run_concurrently
from tidebook.sources.folders import create_scratch_folder
from tidebook.sources.snapshot import Snapshot
from tidebook.sources.warehouse import Warehouse

SALMON_EXPORTERS = ("Kelvarra", "Tusmenia")

_MAX_REQUESTS_IN_MEMORY = 256
_QUESTIONS_PER_JOB = 64
_QUESTION_STATUS_SCHEMA = "question_id bigint, question_text string, answered boolean, sql_text string, message string"
_RESULT_VALUES_SCHEMA = (
    "question_id bigint, subject string, trade_year bigint, amount double"
)


def top_exporters(
    spark: SparkSession,
    folder: str,
    product: str = "shrimp",
    year: int = 2022,
    count: int = 5,
) -> DataFrame:
    """Return the top exporting countries of a product by value in a year."""
    return questions.top_exporters(
        exports(spark, folder, "country_name", product=product), product, year, count
    )


def price_by_year(
    spark: SparkSession, folder: str, product: str = "salmon", first_year: int = 2000
) -> DataFrame:
    """Return a product's yearly global price per tonne since `first_year`."""
    return questions.price_by_year(
        trade(spark, folder, product=product), product, first_year
    )


def continent_imports(spark: SparkSession, folder: str, year: int = 2020) -> DataFrame:
    """Report which continent had the highest import value in a year."""
    return questions.continent_imports(
        trade(spark, folder), Snapshot(spark, folder).table("ref_country"), year
    )


def top_commodities(
    spark: SparkSession, folder: str, year: int = 2023, count: int = 10
) -> DataFrame:
    """Return the top commodities by export value in a year."""
    return questions.top_commodities(
        exports(spark, folder, "commodity_name"), year, count
    )


def export_increase(
    spark: SparkSession,
    folder: str,
    product: str = "tuna",
    start_year: int = 2010,
    end_year: int = 2022,
    count: int = 100,
) -> DataFrame:
    """Return the countries with the largest increase in exports of a product between two years."""
    exports_df = exports(spark, folder, "country_name", product=product)
    return questions.export_increase(exports_df, product, start_year, end_year, count)


def top_commodity_by_volume(
    spark: SparkSession, folder: str, country: str | None = None
) -> DataFrame:
    """Return the top exported commodity by volume for `country`, or for every country by default."""
    return questions.top_commodity_by_volume(
        exports(spark, folder, "country_name", "commodity_name"), country
    )


def compare_countries(
    spark: SparkSession,
    folder: str,
    product: str = "salmon",
    first_country: str = SALMON_EXPORTERS[0],
    second_country: str = SALMON_EXPORTERS[1],
    first_year: int = 2010,
    last_year: int = 2023,
) -> DataFrame:
    """Compare two countries' exports of a product by year."""
    exports_df = exports(spark, folder, "country_name", product=product)
    return questions.compare_countries(
        exports_df, product, first_country, second_country, first_year, last_year
    )


def share_of_total(
    spark: SparkSession,
    folder: str,
    product: str = "salmon",
    countries: Sequence[str] = SALMON_EXPORTERS,
    first_year: int = 2000,
) -> DataFrame:
    """Return the given countries' combined share of a product's global export value since `first_year`."""
    exports_df = exports(spark, folder, "country_name", product=product)
    return questions.share_of_total(exports_df, product, countries, first_year)


def price_change(
    spark: SparkSession,
    folder: str,
    product: str = "shrimp",
    start_year: int = 2010,
    end_year: int = 2022,
) -> DataFrame:
    """Return the percentage change in a product's global price between two years."""
    return questions.price_change(
        trade(spark, folder, product=product), product, start_year, end_year
    )


def growth_multiple(
    spark: SparkSession, folder: str, start_year: int = 1990, end_year: int = 2023
) -> DataFrame:
    """Return the growth multiple of each country's export value between two years."""
    return questions.growth_multiple(
        exports(spark, folder, "country_name"), start_year, end_year
    )


def _build_sql_runner(
    snapshot: Snapshot, *lookups: str, seconds: float | None = None
) -> ReadOnlySqlExecutor:
    """Create a SQL executor on the wide mart, materializing it once so that queries do not recompute its joins."""
    warehouse = snapshot.sandbox(*lookups)
    mart_df = marts.trade_combined_by_year(snapshot.raw_tables())
    mart = warehouse.mart("mart_trade_combined").replace(mart_df, arranged=True)
    return ReadOnlySqlExecutor(
        mart, *map(warehouse.raw, lookups), seconds_per_statement=seconds
    )


def iter_sql_results(
    spark: SparkSession, folder: str, seconds: float | None = DEFAULT_TIMEOUT_SECONDS
) -> Iterator[tuple[int, QueryResult]]:
    """Yield the id and row-limited result of each SQL request in the snapshot. `seconds` is the per-query timeout."""
    snapshot = Snapshot(spark, folder)
    sql_executor = _build_sql_runner(snapshot, seconds=seconds)
    for batch in batched(
        snapshot.table("sql_requests").toLocalIterator(), _MAX_REQUESTS_IN_MEMORY
    ):
        yield from run_concurrently(
            spark,
            lambda r: (r.request_id, sql_executor.run(r.sql_text, r.row_limit)),
            batch,
        )


def guarded_sql(
    spark: SparkSession, folder: str, seconds: float | None = DEFAULT_TIMEOUT_SECONDS
) -> DataFrame:
    """Run read-only, row-limited user SQL on the wide mart and report each result's status and shape."""
    report_rows = []
    for request_id, result in iter_sql_results(spark, folder, seconds):
        shape = (
            (len(result.rows), len(result.schema)) if result.answered else (None, None)
        )
        report_rows.append(
            (request_id, result.answered, result.row_limit, *shape, result.message)
        )
    return create_report_df(
        spark,
        report_rows,
        "request_id bigint, answered boolean, applied_limit int, row_count bigint, column_count int, message string",
    )


def chart_frame(
    spark: SparkSession, folder: str, seconds: float | None = DEFAULT_TIMEOUT_SECONDS
) -> DataFrame:
    """Build bar chart data from the first string and first numeric column of each successful query."""
    bars = [
        (request_id, bar_no, chart.x_column, chart.y_column, *bar)
        for request_id, result in iter_sql_results(spark, folder, seconds)
        if (chart := build_bar_chart(result))
        for bar_no, bar in enumerate(chart.bars, start=1)
    ]
    return create_report_df(
        spark,
        bars,
        "request_id bigint, bar_no int, x_column string, y_column string, x_value string, y_value double",
    )


def _extract_result_values(question_id: int, reply: Reply) -> DataFrame:
    subject = next(
        (name for name, dtype in reply.rows.dtypes if dtype == "string"),
        F.lit(None).cast("string"),
    )
    year = (
        "trade_year"
        if "trade_year" in reply.rows.columns
        else F.lit(None).cast("bigint")
    )
    values_df = reply.rows.select(
        F.lit(question_id).cast("bigint"), subject, year, F.col("amount").cast("double")
    )
    return values_df.toDF("question_id", "subject", "trade_year", "amount")


def dashboard_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the dashboard cube of totals per flow over continent, species group and year."""
    cube_df = dashboard.cube(
        trade(spark, folder, "isscaap_group"),
        Snapshot(spark, folder).table("ref_country"),
    )
    return Warehouse.sandbox(spark).mart("dashboard_cube").replace(cube_df).read()


def decade_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return global trade totals per flow and decade."""
    return dashboard.decade_totals(trade(spark, folder))


def approx_trade_breadth(spark: SparkSession, folder: str) -> DataFrame:
    """Write HLL sketches per flow and year, then estimate distinct commodities and country-commodity pairs."""
    summaries = dashboard.breadth_summaries(trade(spark, folder))
    return dashboard.estimate_cardinality_by_span(
        Warehouse.sandbox(spark).mart("breadth_summaries").replace(summaries).read()
    )


def stratified_preview_sample(
    spark: SparkSession, folder: str, size: int = 100, seed: int = 1
) -> DataFrame:
    """Write a small weighted sample of the wide mart, stratified by flow and year, for exploratory queries."""
    sample_df = dashboard.preview_sample(trusted_rows(spark, folder), size, seed)
    return Warehouse.sandbox(spark).mart("preview").replace(sample_df).read()
