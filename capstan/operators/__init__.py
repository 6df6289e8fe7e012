"""DataFrame -> DataFrame operators: typing, deduplication, merges, history, marts, metrics, checks."""
