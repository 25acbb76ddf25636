"""Mutual fund analytics implemented as DataFrame transformations."""
