"""Dashboard analytics over a fact table with one row per week, state, area and product.

The fact table scales with the number of areas. State, region, product and week can all be heavily
skewed, so they are only used as aggregation keys. Windows run over a single area's series or over
weekly aggregates, so their partition size is bounded by the length of the calendar.
"""
