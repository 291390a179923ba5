"""Readers for the delivered inputs and writers for the text reports."""
