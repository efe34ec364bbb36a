"""Streaming jobs over inbox folders."""
