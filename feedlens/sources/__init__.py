"""Readers for input tables, fetched text extracts, TSV files and ad-hoc SQL."""
