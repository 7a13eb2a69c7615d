"""Accounts receivable: reconciliation of payments and refunds against sales."""
