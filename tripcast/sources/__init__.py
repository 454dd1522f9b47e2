"""Data sources and sinks: tables, topics, replays and exactly-once writers."""
