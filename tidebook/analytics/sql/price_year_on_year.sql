SELECT this.commodity_name, this.isscaap_group, this.trade_flow_label, this.trade_year,
       any_value(this.global_avg_price_usd_per_tonne) AS price,
       price / any_value(past.global_avg_price_usd_per_tonne) FILTER (past.trade_year = this.trade_year - 1)
           AS previous_year_ratio,
       sum(past.global_total_value_usd) FILTER (past.trade_year > this.trade_year - 5)
           / sum(past.global_total_tonnes) FILTER (past.trade_year > this.trade_year - 5) AS five_year_price,
       price / max(past.global_avg_price_usd_per_tonne) AS peak_ratio
FROM mart_price_trends AS this
JOIN mart_price_trends AS past
  ON past.commodity_name = this.commodity_name AND past.trade_year <= this.trade_year
 AND past.isscaap_group IS NOT DISTINCT FROM this.isscaap_group
 AND past.trade_flow_label IS NOT DISTINCT FROM this.trade_flow_label
GROUP BY this.commodity_name, this.isscaap_group, this.trade_flow_label, this.trade_year
