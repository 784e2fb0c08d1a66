"""Fitted models of delay, reviews and sellers."""
