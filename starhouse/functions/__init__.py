"""Column expressions that implement the warehouse's conventions for text, dates and measures."""
