"""Sources and sinks: input tables, topic records, HTTP responses, keyed tables."""
