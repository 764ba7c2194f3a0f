"""Command-line interface with one subcommand per job, for use from a shell or scheduler."""
