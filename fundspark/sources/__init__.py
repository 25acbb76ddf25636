"""Readers and writers for raw datasets, landed files, price API responses and stored tables."""
