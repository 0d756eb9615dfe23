"""Column-level building blocks: text cleaning, date parsing and geometry."""
