"""Models fitted to the feeds, the catalog and the history."""
