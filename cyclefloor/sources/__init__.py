"""Data sources and sinks: input tables, the download client and output writers."""
