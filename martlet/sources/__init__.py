"""Sources and sinks: stored tables, lenient CSV records, landing loads, CSV export."""
