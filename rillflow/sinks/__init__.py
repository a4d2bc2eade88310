"""Outputs: JDBC appends with a replay ledger, files, warehouse tables, topics, console."""
