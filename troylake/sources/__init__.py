"""Readers and writers. Paths can be any Hadoop-compatible URI; credentials come from the cluster configuration."""
