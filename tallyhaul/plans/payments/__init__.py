"""Loan payments: build upload batches from the servicer's feed and reconcile against the ledger."""
