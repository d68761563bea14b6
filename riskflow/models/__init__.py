"""Training, row-based storage and scoring for tree ensembles."""
