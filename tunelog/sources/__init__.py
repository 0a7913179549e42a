"""Readers and writers: raw tables, tab-separated staging, catalog tables and JDBC."""
