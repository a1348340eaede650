"""The warehouse data model and the jobs that load and maintain it."""
