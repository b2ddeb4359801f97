"""Sources and sinks: raw tables, stored tables, song files, JSON batches."""
