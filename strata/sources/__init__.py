"""Raw feeds, landing ingestion and layered table storage."""
