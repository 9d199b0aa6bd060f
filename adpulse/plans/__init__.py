"""Reports and jobs: one function ``f(spark, root)`` per report, plus job functions.

ad_reports       latest-run ad KPIs, top ads, budget plans, snapshot job
kpi_reports      by-id KPI roll-ups, per-run views, revenue change and forecast
marts            by-name marts, landing and snapshot tables
product_reports  product sales, segments, daily sales, duplicate lines
learning         learned rates, pacing, coverage, forecasts and estimates
table_jobs       upserts, quality checks, quarantine, cascade delete, typing

Most modules also hold reference SQL (DuckDB) stating their reports, used by the tests.
"""
