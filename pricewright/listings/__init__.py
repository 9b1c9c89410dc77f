"""Transform raw listings into the clean table: prices, text, categories, ratings and updates."""
