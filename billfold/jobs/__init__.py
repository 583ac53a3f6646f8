"""Batch jobs that write documents and tables. Rerunning a job overwrites its previous output."""
