"""Readers and writers: raw tables, JSON topic folders, CSV lookups, JDBC
range reads, message envelopes and stored tables."""
