"""DataFrame operators: skew-safe per-key work, change capture, merge, graphs, estimates."""
