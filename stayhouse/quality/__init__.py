"""Business rules, foreign-key checks, alerts and health reports."""
