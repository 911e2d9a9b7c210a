"""Input tables, feed ingestion and table sinks."""
