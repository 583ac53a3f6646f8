"""Data sources and sinks: input tables, document folders and persisted tables."""
