"""Table schemas, readers, sinks, export-line parsing and the run workspace."""
