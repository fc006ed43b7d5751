"""Analyses, shared relations, profiles, checks and the report over crash tables."""
