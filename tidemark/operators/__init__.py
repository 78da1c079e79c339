"""DataFrame operators: merges, change capture, history, quality checks and estimates."""
