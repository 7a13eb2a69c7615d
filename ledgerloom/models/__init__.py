"""Models trained on the cleaned data: risk rating, sale failure, segmentation, forecasting, linkage and anomalies."""
