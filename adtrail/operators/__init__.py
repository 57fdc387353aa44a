"""Table operations the reports are built from."""
