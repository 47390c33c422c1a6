"""Readers and writers for landing directories, data lake tables, logs and the warehouse."""
