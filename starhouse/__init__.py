"""A star-schema warehouse for an editorial news system, built and queried with PySpark."""

__version__ = "0.1.0"
