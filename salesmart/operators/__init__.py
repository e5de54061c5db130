"""DataFrame-in, DataFrame-out operators: cleaning, filters, profiling, dimensions, facts, checks."""
