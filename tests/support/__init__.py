"""Shared test helpers and hand-written test data."""
