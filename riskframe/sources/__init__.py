"""Readers and writers for input tables, job outputs, stored metrics and saved models."""
