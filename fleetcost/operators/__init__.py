"""DataFrame operators over landed and curated fleet tables."""
