"""Sources and sinks: table reads, cursor extracts, landing folders, layer tables."""
