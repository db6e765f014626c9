"""Readers: tables, staged text / CSV files, file listings and schemas."""
