"""Readers for the reaction tables, topics and landing files."""
