WITH cells AS (
    SELECT isscaap_group, commodity_fao_code, trade_year,
           sum(quantity_tonnes) AS q, sum(value_usd) / sum(quantity_tonnes) AS p
    FROM trusted_exports
    WHERE isscaap_group IS NOT NULL AND trade_year IS NOT NULL AND quantity_tonnes IS NOT NULL
    GROUP BY ALL
), links AS (
    SELECT this.isscaap_group, this.trade_year, count(past.p) AS matched_commodities,
           sqrt(sum(this.p * past.q) / sum(past.p * past.q)
                * sum(this.p * this.q) FILTER (past.p IS NOT NULL) / sum(past.p * this.q)) AS price_link
    FROM cells AS this
    LEFT JOIN cells AS past
      ON past.isscaap_group = this.isscaap_group AND past.commodity_fao_code = this.commodity_fao_code
     AND past.trade_year = this.trade_year - 1
    GROUP BY ALL
)
SELECT *, 100 * product(coalesce(price_link, 1)) OVER (PARTITION BY isscaap_group ORDER BY trade_year) AS price_index
FROM links
