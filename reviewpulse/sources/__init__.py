"""Readers, loaders and stored-table writers."""
