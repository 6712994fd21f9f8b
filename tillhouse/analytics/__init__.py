"""Customer, category and market basket analytics on the warehouse tables."""
