"""Readers of the raw tables and the first, validating steps over them."""
