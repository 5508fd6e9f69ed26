"""Models trained on purchases: missing value imputation, taste segmentation, recommendations and forecasts."""
