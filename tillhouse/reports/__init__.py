"""Dashboard reports, one module per tab. Each report takes warehouse tables and returns a DataFrame."""
