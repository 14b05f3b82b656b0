"""Structured Streaming sources and jobs over the request topic and the raw zone."""
