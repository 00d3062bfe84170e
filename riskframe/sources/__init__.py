"""Readers for the shop's tables and raw files, and stores for fitted models."""
