"""Data sources and sinks: landed sheets, CSV exports and warehouse tables."""
