"""Reusable DataFrame transformations with no hardcoded paths or dates."""
