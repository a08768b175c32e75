"""Test data and simple, unoptimized reference implementations."""
