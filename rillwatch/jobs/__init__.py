"""Runnable jobs that connect sources, operators and sinks. Each is exposed as a CLI command."""
