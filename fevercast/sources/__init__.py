"""Readers for source files, warehouse tables and external databases."""
