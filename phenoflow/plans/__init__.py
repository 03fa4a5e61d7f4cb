"""Whole jobs: compose operators, write their tables and resume after a stop."""
