"""Reading and writing the staging feed and the warehouse tables."""
