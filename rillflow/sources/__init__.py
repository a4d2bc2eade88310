"""Inputs: table schemas, topic streams, JDBC, polling sources and HTTP calls."""
