"""Search demand reports built on the history table."""
