"""Load plans: restart-safe strategies for writing a job's daily output to its target table."""
