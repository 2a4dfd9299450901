"""Structured Streaming jobs: silver cleaning streams and gold change flows."""
