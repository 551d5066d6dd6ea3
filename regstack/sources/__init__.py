"""Readers and writers: project tables, landing files, sinks, model store."""
