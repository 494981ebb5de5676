"""Readers for ratings, catalogues, text files and archives, and storage for results."""
