"""Model fitting: the league-level forest and per-position style clusters."""
