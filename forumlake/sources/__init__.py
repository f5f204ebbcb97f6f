"""Readers and writers: the given forum tables, raw dump lines, message
topics, staging collections, and the lake's own partitioned tables."""
