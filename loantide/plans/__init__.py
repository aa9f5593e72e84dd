"""Jobs that read sources and write tables: ingestion, incremental refreshes and the full study."""
