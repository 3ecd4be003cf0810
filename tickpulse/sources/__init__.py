"""Sources and sinks: input tables, the trade topic and persisted output tables."""
