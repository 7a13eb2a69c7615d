"""Audit tests on valid sales and customers. Each returns findings for an auditor to review."""
