"""The silver layer: each source table is cleaned and standardized independently."""
