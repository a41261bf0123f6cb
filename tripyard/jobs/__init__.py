"""Jobs that keep datasets up to date. Each is safe to rerun after an interruption at any point."""
