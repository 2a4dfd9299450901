"""Per-table recipes and the named jobs built from the operators."""
