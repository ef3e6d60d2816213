"""Whole jobs that read, write and refresh stored tables: storage, batch refresh, report merge."""
