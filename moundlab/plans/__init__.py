"""plans of moundlab."""
