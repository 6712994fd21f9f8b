"""Data sources: REST endpoints, JSON envelopes, the landing zone and directories of Parquet tables."""
