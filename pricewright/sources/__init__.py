"""Data sources and sinks: input tables, CSV feeds, output tables and working directories."""
