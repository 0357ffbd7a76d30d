"""Reusable DataFrame operators: dense keys, checks, ordered sequences,
sketches and graph algorithms."""
