"""Report tables over raw listings, clean listings and predictions."""
