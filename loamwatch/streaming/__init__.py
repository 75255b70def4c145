"""Structured Streaming queries and the applications built from them."""
