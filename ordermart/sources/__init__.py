"""Readers and writers: raw tables with declared schemas, CSV seeds, stored tables and views."""
