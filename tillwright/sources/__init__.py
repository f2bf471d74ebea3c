"""Readers and writers: lake tables, CSV, JDBC, JSON messages and lines."""
