"""Storage: Parquet tables, warehouse layers, the run log and the shared scratch folder."""
