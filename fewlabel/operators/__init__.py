"""DataFrame operators: cleaning, columns, domains, splits, pools, search, metrics."""
