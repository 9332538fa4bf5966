"""Data sources and sinks: input datasets, Parquet tables and spreadsheet landing directories."""
