"""Structured Streaming jobs over purchase and purchase-file landing folders."""
