"""Column-expression helpers: ratios, labels, formatting and list parsing."""
