"""Relational building blocks shared by the jobs: reshaping, panel windows,
year-on-year turnover, distributed ranking and exact quantiles."""
