"""Readers and writers: stored tables, CSV deliveries, zipped exports, extracts."""
