"""Load jobs that move source rows through the raw and staging layers to the fact table."""
