"""Readers and writers for data folders, zip archives, stored tables and CSV exports."""
