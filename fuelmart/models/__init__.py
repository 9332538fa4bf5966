"""Deterministic models fitted to the price history."""
