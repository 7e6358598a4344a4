"""The five standard reports, their underlying views, and common lookups."""
