"""Training, persistence, scoring and ensembling of MLlib classifiers."""
