"""The mart and the jobs built on it: dimensions, fact, stored loads, reports, audits, models."""
