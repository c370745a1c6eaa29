"""Column expressions: cell typing and rules, exact statistics, labels."""
