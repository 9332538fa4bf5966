"""Read-only audit reports on data that loads drop, duplicate, modify or fail to reject."""
