"""Incremental jobs over crash rows that arrive as streams."""
