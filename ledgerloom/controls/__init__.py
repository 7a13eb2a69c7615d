"""Pipeline controls that detect records rejected, lost, duplicated or corrupted between source and report."""
