"""End-to-end batch jobs that read specs, requests or files, generate data and write the output."""
