"""Maintenance jobs that preserve query performance and limit storage growth in a long-lived warehouse."""
