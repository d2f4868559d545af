"""Structured Streaming version of the per-day session rollup."""
