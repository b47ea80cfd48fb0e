"""Readers for raw inputs and storage for the tables that jobs write."""
