"""Sources and sinks: the only modules that read or write storage."""
