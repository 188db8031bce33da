"""The insurance models: staging, intermediate relations, the star schema, marts and reports."""
