"""Relational building blocks of the recommender, each a DataFrame function."""
