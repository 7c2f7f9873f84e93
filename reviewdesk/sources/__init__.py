"""Readers for the raw tables, and writers for scratch data, published tables and sheets."""
