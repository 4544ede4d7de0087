"""Structured Streaming jobs over the record log, and their batch twins."""
