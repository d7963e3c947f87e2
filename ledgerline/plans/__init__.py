"""The sales model and the reports, jobs and models built on it."""
