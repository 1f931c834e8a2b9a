"""General DataFrame operators for cleaning: rows, columns, duplicates, fills, standardisation."""
