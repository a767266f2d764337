"""Data sources and sinks: folders, CSV files, databases, topics and serving stores."""
