"""Machine learning models for scoring, segmentation, forecasting and recommendations."""
