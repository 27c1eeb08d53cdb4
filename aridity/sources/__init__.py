"""Readers for the raw tables and text deliveries, and the sinks."""
