"""Data sources and sinks: input tables, download directories, the warehouse and databases."""
