"""Structured Streaming jobs over arriving extract files and scoring logs."""
