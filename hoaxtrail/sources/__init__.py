"""Reading and writing tables, feeds and fact-check pages."""
