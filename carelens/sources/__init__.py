"""Readers and writers for the health-plan tables."""
