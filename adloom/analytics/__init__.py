"""Reports, data-quality checks, estimates and models over the loaded data."""
