"""Read-only reports for guide editors, supplier managers and operations."""
