"""Column expressions for IDs, dates, itemsets, terms and exact fractions."""
