"""Reusable DataFrame operators. Keys, time column and widths are arguments throughout."""
