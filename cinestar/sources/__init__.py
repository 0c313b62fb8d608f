"""Readers for everything the warehouse loads."""
