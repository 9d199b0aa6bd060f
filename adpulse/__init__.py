"""adpulse: marketing and product analytics on Spark.

Ad-set and ad simulation facts, campaigns, products and sale lines are turned
into KPI marts, per-ad profitability, Pareto budget plans, product reports and
data-quality findings. Every operator is a plain function from DataFrame to
DataFrame built from Spark's own expressions, so Catalyst plans it and the
same code runs on a laptop or a cluster.

Packages:
    sources    -- typed table reads, landing, snapshots and file/table sinks
    functions  -- column-level helpers (text parsing, guarded ratios, hashing)
    operators  -- the analytics operators (KPIs, running sums, budget plans, ...)
    plans      -- end-to-end jobs and one query function per report
    streaming  -- Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
