"""Sources and sinks: input tables, line-delimited files, topics and output tables."""
