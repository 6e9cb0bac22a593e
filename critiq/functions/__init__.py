"""Column expressions shared by the operators: dates, tokens, cues, ranking."""
