"""Whole jobs over a folder of raw tables: the shop build, its checks and the change report."""
