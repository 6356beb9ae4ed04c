"""Reading the platform tables and writing landed batches, catalogs, documents and models."""
