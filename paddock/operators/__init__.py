"""Schema-agnostic DataFrame operators: relational helpers, keys, merges, schema evolution, checks, repair."""
