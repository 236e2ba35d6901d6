"""User functions callable from SQL."""
