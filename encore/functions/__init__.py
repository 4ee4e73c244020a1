"""Column expressions shared by the operators: scalar rules and line parsing."""
