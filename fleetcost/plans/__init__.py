"""The curated fleet model and the named queries and loads built on it."""
