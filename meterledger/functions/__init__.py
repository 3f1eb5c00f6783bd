"""Column expressions whose results do not depend on the session time zone or ANSI mode."""
