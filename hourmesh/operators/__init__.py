"""General DataFrame operators: keyed merges, skew-safe joins, running totals, mesh graphs."""
