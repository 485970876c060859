"""Column expressions: text analysis, edit distance, JSON validation and document comparison."""
