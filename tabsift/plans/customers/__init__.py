"""Mall customer jobs: preprocessing, exploratory analysis, clustering and segmentation."""
