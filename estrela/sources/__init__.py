"""Reading the landing feeds and writing warehouse tables."""
