"""DataFrame operators shared by the reports, models, jobs and streams."""
