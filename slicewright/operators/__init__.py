"""DataFrame operators: planning, publishing, auditing and reporting."""
