"""Run specs, whole runs, sinks, upsert tables, storage and the named jobs."""
