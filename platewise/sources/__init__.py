"""Reading raw tables with declared types and keeping results as catalog tables."""
