"""DataFrame operators: cleaning, delivery decisions, merges, summaries."""
