"""Multi-step jobs that persist their results to a warehouse. Each is safe to rerun."""
