"""Sources and sinks: landing NDJSON, reading it back, paginated lists, keyed enrichment,
and the loads into the raw tables."""
