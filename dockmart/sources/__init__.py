"""Data sources: replicated tables, text extracts and external databases."""
