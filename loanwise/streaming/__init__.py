"""Structured Streaming jobs over delivered extract rows and the servicer feed."""
