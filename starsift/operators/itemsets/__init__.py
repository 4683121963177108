"""Frequent itemsets: basket preparation, mining, the two-pass SON algorithm and derived results."""
