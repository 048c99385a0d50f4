"""Readers for the raw deliveries and writers for the typed tables built from them."""
