"""The jobs: reports, warehouse builds, data-quality checks and models."""
