"""Reusable DataFrame operators. Each takes column names as arguments and
returns a lazy DataFrame, so Catalyst sees and optimises the whole plan."""
