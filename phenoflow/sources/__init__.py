"""Readers for the input tables, with explicit schemas."""
