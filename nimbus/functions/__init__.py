"""Column-to-Column functions: JSON reading and per-reading derivations."""
