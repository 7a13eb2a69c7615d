"""Table transformations and jobs for the bronze, silver and gold layers."""
