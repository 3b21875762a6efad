"""Read-only analytics over the warehouse: core views, dashboard datasets, trends and estimates."""
