"""Readers and writers for the wallet tables."""
