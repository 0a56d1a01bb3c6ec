"""Readers that turn raw exports into the clean study tables."""
