"""Sources and sinks: typed table scans, the request log, JSON export."""
