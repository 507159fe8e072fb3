"""Column -> Column building blocks: parsers, predicates, labels and formats."""
