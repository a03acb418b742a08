"""The warehouse tables, jobs and reports, composed from the operators."""
