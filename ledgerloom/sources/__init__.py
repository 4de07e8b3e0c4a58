"""Sources and sinks: input tables, topics, result stores and scratch space."""
