"""End-to-end batch jobs that read sources, run quality checks, build reports and write results."""
