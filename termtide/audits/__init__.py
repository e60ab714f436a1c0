"""Data quality reports on the feeds, catalog and history, and on records excluded from a load."""
