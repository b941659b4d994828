"""Streaming jobs that consume a topic or directory and can be stopped and resumed at any time."""
