"""Multi-step jobs: the report sets, the dashboard tables, image-to-violation runs."""
