"""Lazy DataFrame operators, grouped by lake layer and analysis area."""
