"""Structured Streaming jobs.

Each job takes streaming DataFrames, a store and a checkpoint folder, and returns a writer for the
caller to set a trigger on and start. No job sets a watermark, because a commit can be years old
when it arrives and a response can arrive months late.
"""
