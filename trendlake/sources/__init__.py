"""Readers for the forms the raw data arrives in."""
