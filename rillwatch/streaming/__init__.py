"""Structured Streaming query execution, recovery and stateful operators."""
