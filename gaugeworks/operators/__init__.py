"""Generic DataFrame-to-DataFrame batch operators, independent of any specific table."""
