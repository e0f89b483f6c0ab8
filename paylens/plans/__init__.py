"""Multi-step pipelines that read from and write to storage."""
