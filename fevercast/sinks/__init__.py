"""Atomic writers: an interrupted job never exposes partial output."""
