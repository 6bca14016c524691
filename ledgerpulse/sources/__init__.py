"""Readers for the bank's nine feeds, as raw broker records or as landed tables."""
