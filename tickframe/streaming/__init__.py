"""Structured Streaming jobs: live ingest, candles, close bars, late trades, word counts, correlation."""
