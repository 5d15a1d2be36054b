"""Maintenance jobs that keep stored tables up to date and efficient to read."""
