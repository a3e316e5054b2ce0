"""Readers and writers: stored tables, CSV exports and the profile JSON."""
