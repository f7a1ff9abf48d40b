"""Spark runtime utilities: session setup, sizing settings and shared scratch storage."""
