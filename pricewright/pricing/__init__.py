"""Price user-entered requests and new offers with the saved models."""
