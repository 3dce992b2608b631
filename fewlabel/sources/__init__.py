"""Readers and writers: raw samples, role-file listings and CSV lines, sinks."""
