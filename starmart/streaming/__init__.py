"""Structured Streaming jobs that keep the fact, its latest versions and its checks current."""
