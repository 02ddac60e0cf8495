"""Machine learning jobs on profiles and selections: record linkage, similarity search, segmentation and prediction."""
