"""Multi-step batch jobs that keep warehouse tables up to date."""
