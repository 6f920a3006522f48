"""Readers for the stored tables and loaders that type the raw catalog."""
