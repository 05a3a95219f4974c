"""Batch jobs that load data from the topic and the history files through silver into the warehouse."""
