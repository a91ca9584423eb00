"""Jobs that wire the operators to input folders and stored tables."""
