"""Multi-step jobs that read from and write to the given locations. Each is safe to rerun after an interruption."""
