"""Composable DataFrame transformations."""
