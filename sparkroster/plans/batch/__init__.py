"""The batch pipeline and its supporting jobs: data generation, export and lineage."""
