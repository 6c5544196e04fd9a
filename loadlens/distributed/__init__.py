"""Running aggregates, ranks, medians and substring matching that stay parallel on skewed data."""
