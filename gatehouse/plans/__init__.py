"""The batch jobs that load the warehouse. Each can be rerun or restarted without harm."""
