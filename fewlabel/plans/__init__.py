"""End-to-end dataflows: experiment preparation, acquisition and learning curves."""
