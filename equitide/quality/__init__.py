"""Data quality: reusable rules, the job that runs them, and table-level audits."""
