"""Readers that load raw tables, files and documents into flat DataFrames with explicit schemas."""
