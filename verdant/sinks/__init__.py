"""Outputs: CSV landing files and warehouse tables."""
