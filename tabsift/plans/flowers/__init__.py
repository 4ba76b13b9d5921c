"""Flower specimens: cluster the measurements and compare the clusters with species labels."""
