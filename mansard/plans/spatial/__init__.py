"""Price maps and proximity analyses of sales."""
