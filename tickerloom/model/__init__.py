"""Training, persistence, scoring and evaluation for the five-class boosted-tree model."""
