"""The normalization jobs and the reports built on their tables."""
