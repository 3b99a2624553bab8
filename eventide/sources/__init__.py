"""Readers and writers: files, JSON lines, delimited lines, topics, JDBC, generators."""
