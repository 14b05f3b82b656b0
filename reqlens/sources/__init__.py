"""Readers and writers: the log tables, the storage zones and the request topic."""
