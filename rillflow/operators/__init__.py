"""DataFrame operators: bucketed scans, windows, sessions, joins, running aggregates, routing."""
