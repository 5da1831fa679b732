"""Structured Streaming forms of the jobs: landing with exactly-once file sinks,
stateful retract changelogs, upsert tables and early window results."""
