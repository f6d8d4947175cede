"""Data and model quality checks: declarative tests, freshness checks, schema contracts and fixture tests."""
