"""Readers for the run log, the mapping sheet and other inputs, all with explicit schemas."""
