"""Reports on data quality, crowd answers and volunteer participation."""
