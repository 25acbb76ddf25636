"""Domain-agnostic DataFrame operators for large and skewed datasets."""
