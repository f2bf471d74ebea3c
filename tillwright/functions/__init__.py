"""Column-level building blocks: time parsing, money, strings, zones, draws."""
