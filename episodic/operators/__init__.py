"""Generic DataFrame operators: joins over time, ordered lookups, rollups, rules."""
