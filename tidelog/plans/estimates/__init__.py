"""Approximate queries in bounded memory, using sketches and sampling."""
