"""Machine learning jobs for postings: classification, salary prediction, segmentation, matching and forecasting."""
