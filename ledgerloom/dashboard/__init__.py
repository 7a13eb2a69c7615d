"""Datasets for the sales and compliance dashboard: KPI cards, charts and shared dimensions."""
