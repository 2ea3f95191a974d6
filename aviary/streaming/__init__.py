"""Incremental jobs: identifications arrive as a stream of appended rows."""
