"""Reading the raw tables and writing reports out."""
