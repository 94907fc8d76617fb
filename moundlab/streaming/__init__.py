"""streaming of moundlab."""
