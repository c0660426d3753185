"""Structured Streaming jobs. Each stores its checkpoint and outputs in a workspace and resumes from them."""
