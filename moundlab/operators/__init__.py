"""operators of moundlab."""
