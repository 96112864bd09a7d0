"""Readers and writers for the keyed logs, batch and streaming, with declared schemas."""
