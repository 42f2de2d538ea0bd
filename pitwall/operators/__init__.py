"""Reusable DataFrame -> DataFrame steps. Keys and parameters are arguments."""
