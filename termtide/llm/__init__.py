"""Text corpus preparation for LLM training: filtering, deduplication, mixing, sharding and packing."""
