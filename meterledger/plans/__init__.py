"""Jobs that combine operators with table reads and writes."""
