"""Readers for the feed tables, the raw zone and the summary topic."""
