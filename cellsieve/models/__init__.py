"""Text classifier implementations and their on-disk storage."""
