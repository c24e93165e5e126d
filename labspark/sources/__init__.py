"""Sources and sinks: typed table scans, payload parsing, workbooks and versioned writes."""
