"""Structured Streaming jobs: response ingestion, the long-format AQI table
kept current under late rows, and live scenario scoring."""
