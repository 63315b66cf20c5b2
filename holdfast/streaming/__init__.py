"""Structured Streaming jobs over landing files. Each resumes from its checkpoint on restart."""
