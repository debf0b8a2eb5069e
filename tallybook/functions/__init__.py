"""Column expressions shared by the operators: JSON typing, literal parsing,
text matching, CSV rendering, hashing and time parsing."""
