"""Market, price, growth and trade structure analyses.

A `trade_df` parameter accepts the wide mart filtered by `marts.filter_trusted`, or the pre-aggregated
`totals.trade_totals`, which yields the same sums from fewer rows. A `mart_df` parameter requires unaggregated mart
rows, because the analysis depends on individual records.

Every analysis aggregates before applying ranking or time-series windows. A window partition therefore holds at most
one row per country or per year, regardless of the number of input records.
"""
