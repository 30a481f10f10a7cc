"""Readers for the input tables, parsers of stored API responses, and sinks."""
