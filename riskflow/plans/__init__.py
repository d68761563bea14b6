"""Jobs that read from and write to storage: workflow stages, end-to-end workflows and analyses."""
