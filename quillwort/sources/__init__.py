"""Readers and writers for input tables, line-based formats, text reports and catalog tables."""
