"""Table definitions and I/O for source exports, text files and stored tables."""
