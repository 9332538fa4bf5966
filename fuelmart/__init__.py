"""Spark jobs that turn weekly fuel-price bulletins into an analysis-ready data mart."""

__version__ = "0.1.0"
