"""DataFrame-to-DataFrame operators, shared by the batch jobs and the streaming services."""
