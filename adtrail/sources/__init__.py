"""Readers: raw log text, the typed log and the side tables of the jobs."""
