"""Analyses over purchases and stock, each a lazy DataFrame transformation."""
