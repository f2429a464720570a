"""Structured Streaming jobs that keep the raw table and layers current as data lands."""
