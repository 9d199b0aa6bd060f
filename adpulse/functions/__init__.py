"""Column helpers: text-measure parsing, guarded ratios, the repeatable simulated CTR."""
