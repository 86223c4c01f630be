"""Table scans, lookups, file formats and sinks."""
