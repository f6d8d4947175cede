"""Domain-agnostic table operators: merges, history, rankings and joins."""
