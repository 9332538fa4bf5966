"""Data profiling for tables before loading. Each profile covers all columns in a single scan."""
