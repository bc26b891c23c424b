"""Models trained on sales data: forecasting, segmentation, imputation and recommendations."""
