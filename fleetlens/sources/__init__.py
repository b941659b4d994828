"""Data sources and sinks: topics, tables, text directories and object stores."""
