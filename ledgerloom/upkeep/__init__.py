"""Maintenance jobs that validate and repair the landed table and refresh stored insights."""
