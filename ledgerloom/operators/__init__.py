"""DataFrame-to-DataFrame operators over the ledger tables and the transfer table."""
