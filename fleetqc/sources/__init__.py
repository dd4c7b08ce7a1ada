"""Fleet table schemas, readers, file export and crew upload ingestion."""
