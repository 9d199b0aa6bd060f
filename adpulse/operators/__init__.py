"""Analytics operators: functions from DataFrame to DataFrame.

ads       per-ad KPIs, profit classes, top ads
running   running totals in a global order that scale past one task
budget    Pareto cut, budget reallocation and outcome projection
kpis      ad-set / campaign / global roll-ups and top products
products  product sales KPIs, catalogue margin, median and k-means segments
quality   not-null, non-negative, unique-key and reference checks
upsert    set-based application of ordered update batches
tables    typing to a declared schema, key assignment, report ordering
joins     null-safe joins and one-row attachments
"""
