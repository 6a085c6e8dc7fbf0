"""Readers for tables, streams, topics and generated sequences."""
