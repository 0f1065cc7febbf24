"""Sources and sinks: extract files, CSV records, landing, seeds and stored tables."""
