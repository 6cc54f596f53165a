"""Incremental intake of decoded pages and model replies."""
