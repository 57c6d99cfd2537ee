"""Readers and writers: the topic dump, stored tables, relational and time-series sinks."""
