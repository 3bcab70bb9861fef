"""Help desk ETL on Spark: load raw JSON exports into warehouse tables, run quality checks and build dashboards."""

__version__ = "0.1.0"
