"""Readers for the input tables, the log topic and log file directories."""
