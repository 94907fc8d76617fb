"""functions of moundlab."""
