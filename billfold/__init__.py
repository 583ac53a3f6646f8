"""Billfold: Spark jobs that turn invoice documents into a star schema and reports."""

__version__ = "0.1.0"
