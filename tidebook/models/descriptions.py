"""Mart lineage and column descriptions for SQL users."""

MODEL_LINEAGE = {
    "mart_trade_combined": (
        "stg_trade_value",
        "stg_trade_quantity",
        "ref_country",
        "ref_commodity",
    ),
    "mart_top_exporters": ("mart_trade_combined",),
    "mart_price_trends": ("mart_trade_combined",),
}

COLUMN_DESCRIPTIONS = {
    "trade_flow_code": "Direction of trade: E export, I import, R re-export",
    "trade_flow_label": "Export, Import or Reexport; an unknown code stands for itself",
    "country_un_code": "Three-digit code of the reporting country",
    "country_name": "Name of the reporting country; null if its code is not listed",
    "country_iso3": "Three-letter code of the reporting country",
    "commodity_fao_code": "Dotted code of the product",
    "commodity_name": "Name of the product, with species and form; null if its code is not listed",
    "isscaap_group": "Number of the product's species group, as text",
    "trade_year": "Calendar year of the trade",
    "decade": "First year of the decade",
    "data_quality_flag": "Status of the value figure: A official, E estimated, X special case",
    "data_quality_label": "Official, Estimated or Other",
    "value_usd_thousands": "Value as reported, in thousands of US dollars",
    "value_usd": "Value in US dollars",
    "quantity_tonnes": "Weight in tonnes; null if none was reported",
    "unit_price_usd_per_tonne": "The row's dollars over its tonnes; null without tonnes",
    "total_export_value_usd": "Summed export value in US dollars",
    "total_export_tonnes": "Summed export weight; null if no row has one",
    "avg_unit_price_usd_per_tonne": "Plain mean of the rows' unit prices",
    "record_count": "Rows of the wide mart behind this row",
    "global_avg_price_usd_per_tonne": "Summed dollars over summed tonnes",
    "global_total_value_usd": "Summed value of the rows that have tonnes",
    "global_total_tonnes": "Summed weight in tonnes",
    "reporting_country_count": "Distinct country codes behind this row",
}
