"""Readers and writers for the landed inputs and the produced tables."""
