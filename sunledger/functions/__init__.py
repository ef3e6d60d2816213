"""Column expressions shared by the operators: contract rules, time arithmetic, text parsing."""
