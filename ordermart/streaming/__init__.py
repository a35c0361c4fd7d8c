"""Structured Streaming jobs: feeds of raw extracts kept merged into current tables.

Every job writes through ``foreachBatch`` into tables advanced by a commit log
whose mark is the micro-batch id.  After a restart Spark replays the last
uncommitted micro-batch from its checkpoint; a batch whose id is already
committed is skipped, so nothing is lost or counted twice.
"""
