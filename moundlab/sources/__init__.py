"""sources of moundlab."""
