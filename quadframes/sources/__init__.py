"""Readers and writers for input tables, result XML, text directories and published versions."""
