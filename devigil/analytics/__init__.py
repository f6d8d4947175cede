"""Analytical queries on reports: dashboards, safety signals, audits and category suggestions."""
