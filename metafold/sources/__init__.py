"""Readers of landed tables."""

from metafold.sources.landed import read_landed

__all__ = ["read_landed"]
