"""Batch write jobs. Each job reads a warehouse and commits its changes atomically."""
