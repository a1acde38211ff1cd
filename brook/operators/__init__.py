"""DataFrame operators: word counts, cumulative distributions and thresholds, correlation, keyed sums."""
