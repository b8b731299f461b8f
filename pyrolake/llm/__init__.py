"""Operators that turn a crawl of text documents into language-model training data."""
