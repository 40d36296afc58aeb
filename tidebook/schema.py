"""Code lists, keys and table schemas shared between jobs."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The publisher's trade flow codes.
EXPORT, IMPORT, REEXPORT = "E", "I", "R"
FLOW_LABELS = {EXPORT: "Export", IMPORT: "Import", REEXPORT: "Reexport"}

# The publisher's data quality flags.
OFFICIAL = "A"
ESTIMATED = "E"
NOT_SIGNIFICANT = "N"
TRUSTED_FLAGS = (OFFICIAL, ESTIMATED)

SERIES_KEY = ["trade_flow_code", "country_un_code", "commodity_fao_code"]
TRADE_KEY = [*SERIES_KEY, "trade_year"]
RAW_KEY = [*SERIES_KEY, "period"]

_TEXT = StringType()
_LONG = LongType()
_DOUBLE = DoubleType()


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_CODE_COLUMNS = dict.fromkeys(SERIES_KEY, _TEXT)
_RAW_COLUMNS = dict(
    _CODE_COLUMNS, measure=_TEXT, period=_TEXT, status=_TEXT, value=_TEXT
)

RAW_FIGURES = _table(**_RAW_COLUMNS)
REF_COMMODITY = _table(fao_code=_TEXT, commodity_name_en=_TEXT, isscaap_group=_TEXT)
REF_COUNTRY = _table(
    un_code=_TEXT,
    name_en=_TEXT,
    iso2_code=_TEXT,
    iso3_code=_TEXT,
    continent_group=_TEXT,
)

RAW_TABLES = {
    "raw_trade_value": RAW_FIGURES,
    "raw_trade_quantity": RAW_FIGURES,
    "ref_commodity": REF_COMMODITY,
    "ref_country": REF_COUNTRY,
}

STAGED_VALUE = _table(
    **_CODE_COLUMNS,
    trade_year=_LONG,
    data_quality_flag=_TEXT,
    value_usd_thousands=_DOUBLE,
    value_usd=_DOUBLE,
    data_quality_label=_TEXT,
)

TRADE_COMBINED = _table(
    **_CODE_COLUMNS,
    trade_year=_LONG,
    data_quality_flag=_TEXT,
    data_quality_label=_TEXT,
    value_usd_thousands=_DOUBLE,
    value_usd=_DOUBLE,
    quantity_tonnes=_DOUBLE,
    unit_price_usd_per_tonne=_DOUBLE,
    country_name=_TEXT,
    country_iso3=_TEXT,
    trade_flow_label=_TEXT,
    commodity_name=_TEXT,
    isscaap_group=_TEXT,
)
TOP_EXPORTERS = _table(
    country_name=_TEXT,
    country_iso3=_TEXT,
    commodity_name=_TEXT,
    isscaap_group=_TEXT,
    trade_year=_LONG,
    decade=_DOUBLE,
    total_export_value_usd=_DOUBLE,
    total_export_tonnes=_DOUBLE,
    avg_unit_price_usd_per_tonne=_DOUBLE,
    record_count=_LONG,
)
PRICE_TRENDS = _table(
    trade_year=_LONG,
    commodity_name=_TEXT,
    isscaap_group=_TEXT,
    trade_flow_label=_TEXT,
    global_avg_price_usd_per_tonne=_DOUBLE,
    global_total_value_usd=_DOUBLE,
    global_total_tonnes=_DOUBLE,
    reporting_country_count=_LONG,
)

MARTS = {
    "mart_trade_combined": TRADE_COMBINED,
    "mart_top_exporters": TOP_EXPORTERS,
    "mart_price_trends": PRICE_TRENDS,
}

TRADE_FACTS = _table(
    **_CODE_COLUMNS, trade_year=_LONG, value_usd=_DOUBLE, quantity_tonnes=_DOUBLE
)

# Tables in the marts database that are partitioned by year.
YEARLY_TABLES = {**MARTS, "fact_trade": TRADE_FACTS}

REVISIONS = _table(
    revision_id=_LONG,
    dataset=_TEXT,
    change_kind=_TEXT,
    **_RAW_COLUMNS,
    issued_at=TimestampType(),
    received_at=TimestampType(),
)
FILE_ARCHIVE = _table(file_id=_LONG, file_name=_TEXT, content=_TEXT)
SQL_REQUESTS = _table(request_id=_LONG, sql_text=_TEXT, row_limit=IntegerType())
PLAIN_QUESTIONS = _table(question_id=_LONG, question_text=_TEXT)
