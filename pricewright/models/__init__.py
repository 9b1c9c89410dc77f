"""Selling price models: features, fitting, evaluation and selection."""
