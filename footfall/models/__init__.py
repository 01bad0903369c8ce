"""Models trained on hits: purchase propensity, recommendations, forecasting and segmentation."""
