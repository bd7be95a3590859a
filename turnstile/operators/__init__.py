"""Relational operators over the warehouse star, the sheet and the text lines."""
