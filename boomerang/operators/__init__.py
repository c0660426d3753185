"""DataFrame building blocks: skew-safe joins, running totals, quantiles, sampling and order preparation."""
