"""Operators that turn a document or conversation table into training data for language models."""
