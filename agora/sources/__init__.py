"""Table schemas, loading and curated ingest and tables kept current."""
