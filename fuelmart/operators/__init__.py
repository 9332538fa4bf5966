"""Domain-agnostic DataFrame operators that can be chained with `transform`."""
