"""Column rules shared by batch jobs and streams."""
