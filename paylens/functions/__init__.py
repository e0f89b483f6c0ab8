"""Column expressions for substrings, labels, hashes and delimited text."""
