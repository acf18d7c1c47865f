"""Readers and writers of the stored tables and the raw feeds."""
