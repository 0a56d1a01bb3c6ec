"""The study's analyses: each takes the clean tables and returns a lazy DataFrame."""
