"""Batch jobs that load and maintain tables: catalog, prices, metrics, ranks and exports."""
