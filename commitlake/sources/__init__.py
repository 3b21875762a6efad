"""Readers and writers for input tables, the landing folder, the warehouse, reports and scratch space."""
