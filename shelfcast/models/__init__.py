"""Random forest training, persistence and scoring, with support for custom scoring rules."""
