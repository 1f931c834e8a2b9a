"""Column expressions: comparison keys, trimming, date layouts and name keys."""
