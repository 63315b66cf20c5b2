"""Readers and writers for input tables and pipeline outputs."""
