"""End-to-end jobs composed from the operators: transform, load, analytics and full runs."""
