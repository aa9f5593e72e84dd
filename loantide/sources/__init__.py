"""Readers and writers for staged tables, news files, loan extracts, archives and stage outputs."""
