"""Structured Streaming jobs that keep facts and the registry current as extract files arrive."""
