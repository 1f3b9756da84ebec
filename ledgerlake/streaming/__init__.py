"""Structured Streaming jobs: bronze arrivals to silver and gold, envelope verdicts, metric windows."""
