"""Model-based reports on trades: segmentation, forecasting and scoring."""
