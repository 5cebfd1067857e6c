"""Readers and writers for the lake's files and tables."""
