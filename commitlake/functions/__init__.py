"""Scalar expression builders. Each takes and returns SQL strings, so DataFrame code and SQL views can share it."""
