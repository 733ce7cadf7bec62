"""Training sets: a spine of labelled rows, enriched from feature tables, split and materialized."""
