"""Reusable DataFrame operators: statistics, ranking, joins, treatment, assignment."""
